from __future__ import annotations

import base64
import os
import random
import struct
import zlib
from collections import Counter

import pytest
import tiktoken
from made_documents import documents, ordered, pairs, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipeguard.llm import byte_bpe, packing, token_records

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tiktoken_ids():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 4_096), (50, 20), (7, 3)])
def test_encoding_equals_the_library_however_texts_are_cut(spark, tiktoken_ids, chunk, overlap):
    no_break = [(900, "é" * 400), (901, "a\n\n\n\n" * 60), (902, " " * 130 + "z"), (903, "<|endoftext|>")]
    docs = documents(spark, no_break)
    tokens = byte_bpe.encode_texts(docs, RANKS, chunk, overlap)
    got = byte_bpe.decode_ids(tokens, RANKS).collect()
    wanted = [(i, packed(tiktoken_ids(t)), t.encode()) for i, t in pairs(docs)]
    assert ordered((r[0], bytes(r[1]), bytes(r[2])) for r in got) == ordered(wanted)


def test_records_keep_order_and_can_be_read_at_any_offset(spark, tokenizer_ids, tmp_path):
    docs = documents(spark)
    folder = str(tmp_path / "records")
    token_records.write_token_records(docs, folder, TOKENIZER, end_id=2)
    index = spark.read.parquet(f"{folder}/index").collect()
    wanted = [(i, packed([*tokenizer_ids(t), 2])) for i, t in pairs(docs)]
    random.Random(1).shuffle(index)
    got = []
    for row in index:
        with open(f"{folder}/records/{row['file']}", "rb") as file:
            got.append(token_records.read_record(file, row["offset"], row["length"]))
    assert ordered(got) == ordered(wanted)
    stream = sorted(index, key=lambda r: (r["file"], r["offset"]))
    ids = [r["doc_id"] for r in stream]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_damaged_record_is_noticed():
    record = token_records.frame(b"payload")
    assert token_records.unframe(record) == b"payload"
    for place in range(len(record)):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(damaged))


def test_every_piece_is_packed_once_without_gaps(spark, tokenizer_ids):
    rng = random.Random(3)
    docs = documents(spark, [(800 + k, sentence(rng, 60 * k)) for k in range(9)])
    capacity = 256
    rows = packing.packed_sequences(docs, TOKENIZER, capacity=capacity).collect()
    by_document: Counter = Counter()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_document[(r["doc_id"], r["piece"], r["start"], bytes(r["ids"]))] += 1
    wanted: Counter = Counter()
    for i, text in pairs(docs):
        ids = [*tokenizer_ids(text), 0]
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        wanted.update((i, k, a, packed(ids[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)))
    assert by_document == wanted
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_all_lengths_in_about_as_few_sequences_as_best_fit(seed):
    rng = random.Random(seed)
    kinds = [lambda: rng.randint(1, 2048), lambda: min(2048, int(rng.lognormvariate(6, 1)) + 1), lambda: 683]
    histogram = Counter(rng.choice(kinds)() for _ in range(30_000))
    plan = packing.plan_sequences(dict(histogram))
    placed: Counter = Counter()
    for s in plan:
        assert s.count > 0 and s.room(2048) >= 0
        placed.update({length: n * s.count for length, n in s.content.items()})
    assert placed == histogram
    # Best-fit decreasing over the single pieces.
    rooms = [0] * 2049
    opened = 0
    for length in sorted(histogram.elements(), reverse=True):
        room = next((r for r in range(length, 2048) if rooms[r]), 2048)
        opened += room == 2048
        rooms[room] -= room < 2048
        rooms[room - length] += 1
    assert sum(s.count for s in plan) <= 1.005 * opened


def test_empty_tables(spark):
    none = documents(spark).where("false")
    assert byte_bpe.encode_texts(none, RANKS).count() == 0
    assert packing.packed_sequences(none, TOKENIZER).count() == 0


def test_checksums_are_of_the_ids(spark, tokenizer_ids):
    docs = documents(spark).where("doc_id = 5")
    row = packing.token_pieces(docs, TOKENIZER).select(F.crc32("ids").alias("c")).first()
    assert row["c"] == zlib.crc32(packed([*tokenizer_ids(pairs(docs)[0][1]), 0]))
