from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from made_documents import documents, ordered, pairs, sentence

from swipeguard.llm import exact_dedup, line_dedup, passage_dedup, simhash
from swipeguard.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("filter_bits", [exact_dedup.FILTER_BITS, 16])
def test_exact_groups_whatever_the_filter_size(spark, filter_bits):
    docs = documents(spark)
    groups = defaultdict(list)
    for i, text in pairs(docs):
        groups[text].append(i)
    wanted = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        wanted += [(i, keep, len(ids), i == keep, digest) for i in ids]
    assert ordered(exact_dedup.duplicate_groups(docs, filter_bits).collect()) == ordered(wanted)


def slow_fingerprint(text: str) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part", [simhash.PART, 3])
def test_near_duplicates_equal_all_pairs(spark, part, monkeypatch):
    monkeypatch.setattr(simhash.close_pairs, "__defaults__", (simhash.MAX_BITS, part))
    rng = random.Random(5)
    base = sentence(rng, 400).split()
    close = []
    for k in range(60):
        words = list(base)
        words[rng.randrange(len(words))] = f"changed{k}"
        close.append((1000 + k, " ".join(words)))
    docs = documents(spark, close)
    prints = [(i, slow_fingerprint(t)) for i, t in pairs(docs)]
    groups: list[set] = []
    for i, p in prints:
        joined = [g for g in groups if any((p ^ q).bit_count() <= 4 for _, q in g)]
        groups = [g for g in groups if g not in joined] + [set().union({(i, p)}, *joined)]
    smallest = {p: min((i for i, _ in g if i is not None), default=None) for g in groups for _, p in g}
    got = [(r[0], r[1] % 2**64, r[2]) for r in simhash.near_duplicates(docs).collect()]
    assert ordered(got) == ordered((i, p, smallest[p]) for i, p in prints)

    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert ordered([r[0]] for r in kept.collect()) == ordered(
        [[i] for i in {s for s in smallest.values() if s is not None}] + [[None]]
    )


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r[0]: r[1] for r in rows} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)}


def without_repeated_runs(rows: set[tuple[int | None, str]], run: int) -> dict:
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    first: dict = {}
    out = {}
    for i, text in order:
        lines = text.split("\n")
        gone = set()
        for width in range(1, run + 1):
            for s in range(len(lines) - width + 1):
                key = tuple(lines[s : s + width])
                if "".join(key).strip() and (width == run or len(WORD.findall("\n".join(key))) > 50):
                    owner, at = first.setdefault(key, ((i, text), s))
                    if owner != (i, text) or s >= at + width:
                        gone.update(range(s, s + width))
        out[i, text] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_later_runs_of_lines_are_deleted(spark):
    run = "one line\nanother line\n\nthird line"
    extra = [
        (700, f"top\n{run}\nend"),
        (701, f"other top\n{run}\nother end\n{run}\ntail"),
        (702, "same\n" * 12),
        (703, "one line\nanother line"),
        (704, "\n\n\n\n\n"),
        (705, "\n\n\n\n"),
    ]
    docs = documents(spark, extra)
    wanted = without_repeated_runs(set(pairs(docs)), line_dedup.RUN_LINES)
    result = line_dedup.remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert ordered(pairs(result)) == ordered((i, wanted[i, t]) for i, t in pairs(docs))
    assert all(r["n_chars"] == len(r["text"] or "") for r in result.collect())


def test_long_passages_of_one_or_two_lines_are_deleted(spark):
    rng = random.Random(8)
    one, half, rest, short = (sentence(rng, n) for n in (51, 30, 21, 50))
    texts = [
        f"a\n{one}\nb", one, f"c\n{one}\nd\n{one}",
        f"{half}\n{rest}", f"e\n{half}\n{rest}\nf", f"{half}\ng",
        short, f"{short}\nh",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = dict(pairs(line_dedup.remove_repeated_lines(docs)))
    assert result == dict(enumerate([texts[0], "", "c\nd", texts[3], "e\nf", *texts[5:]]))


def without_passages(rows: list[tuple[int | None, str]], window: int = 50) -> list[tuple]:
    first: dict = {}
    for i, text in rows:
        words = WORD.findall(text)
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words = WORD.findall(text)
        gone = set()
        for s in range(len(words) - window + 1):
            if i is not None and first[tuple(words[s : s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("cells", [passage_dedup.SKETCH_CELLS, 8])
def test_passages_of_earlier_documents_are_removed(spark, cells):
    rng = random.Random(9)
    long = sentence(rng, 300).split()
    extra = [(600 + k, " ".join([f"own{k}", *long[20 * k : 20 * k + 90], f"end{k}"])) for k in range(9)]
    docs = documents(spark, [*extra, (650, " ".join(long))])
    assert ordered(passage_dedup.remove_passages(docs, cells).collect()) == ordered(without_passages(pairs(docs)))


def test_empty_tables(spark):
    none = documents(spark).where("false")
    for operator in (
        exact_dedup.duplicate_groups,
        simhash.one_of_each_group,
        line_dedup.remove_repeated_lines,
        passage_dedup.remove_passages,
    ):
        assert operator(none).count() == 0
