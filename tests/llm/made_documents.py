"""Small made-up documents with everything that is odd in a document table."""

from __future__ import annotations

import random

#: Extra columns whose names the operators also use inside or return.
SCHEMA = (
    "doc_id long, text string, source string, n_chars long, n_words string, kept string, length string, "
    "spans string, start string, ids string, host string, owner string, text_key string, component string"
)
SYLLABLES = "an the ou ti ön ça ño er in st qu 7 ll é".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def texts(seed: int = 1) -> list[str | None]:
    """Unique texts, exact and near copies, shared passages and odd ones."""
    rng = random.Random(seed)
    plain = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    passage = sentence(rng, 70)
    near = [plain[3].replace(" ", "  ", 1), plain[3] + " end", plain[4] + "\nlast line"]
    shared = [f"{sentence(rng, 30)} {passage}\n{sentence(rng, 12)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "word", "a\x1cb\xa0c  d \n\n\n e", "don't  we'll\r\n\r\n", "x " * 300, "😀 é" * 40]
    return plain + [plain[3]] * 3 + [plain[5]] + near + shared + odd + [None, ""]


def documents(spark, extra: list[tuple[int | None, str | None]] = (), seed: int = 1):
    """The texts under ascending ids, one row twice, one row without an id."""
    rows = list(enumerate(texts(seed), start=1))
    rows += [rows[2], (None, rows[0][1]), *extra]
    full = [(i, t, f"s{(i or 0) % 3}" if i != 9 else None, len(t or ""), *["x"] * 10) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def pairs(docs) -> list[tuple[int | None, str]]:
    """doc_id and text, null read as empty."""
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))
