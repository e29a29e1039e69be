from __future__ import annotations

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

from tests.llm.made_documents import SCHEMA, sentence

# A credential made up for the test.
PASSWORD = "Zx81kQpTr5Lm2Vn7"


def run(spark, folder, rows) -> dict[int, str]:
    """The texts that come out, each put together from its pieces."""
    full = [(i, t, f"s{i % 3}", len(t or ""), *["x"] * 10) for i, t in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(folder)).collect()
    ids: dict[int, list[int]] = {}
    end: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == end.get(p["sequence_id"], 0)
        end[p["sequence_id"]] = p["offset"] + p["length"]
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        so_far = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(so_far) and len(p["ids"]) == 4 * p["length"]
        so_far += memoryview(bytes(p["ids"])).cast("I").tolist()
    assert all(n <= 2048 for n in end.values()) and all(found.pop() == 0 for found in ids.values())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.decode(found) for i, found in ids.items()}


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(3)
    clean = {i: "\n".join(sentence(rng, 40) for _ in range(3)) for i in range(1, 11)}
    clean[10] = sentence(rng, 3000)
    spaced = clean[4].replace(" ", "  ")
    repeated = sentence(rng, 60)
    rows = [
        *clean.items(), (20, "too short"), (21, None), (22, ""), (23, spaced),
        (24, f"{sentence(rng, 50)}\n{repeated}"), (25, f"{sentence(rng, 50)}\n{repeated}"),
        (26, f'{sentence(rng, 50)} password = "{PASSWORD}"'),
    ]
    out = run(spark, tmp_path, rows)
    assert not out.keys() & {20, 21, 22}
    assert len(out.keys() & {4, 23}) == 1
    assert {i: out.get(i) for i in clean if i != 4} == {i: t for i, t in clean.items() if i != 4}
    assert repeated in out[24] and repeated not in out[25] and len(out[25]) > 50
    assert 26 in out and PASSWORD not in out[26]


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, []) == {}
