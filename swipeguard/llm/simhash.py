"""Near-duplicate documents by SimHash fingerprints.

Texts are lower-cased (A-Z only) and split at blanks and the control characters
from tab to carriage return; every run of ``shingle_words`` words is hashed
with XXH64, seed 42, repeats included.  A fingerprint bit is set when over half
of the hashes have it.  A shorter text is one shingle; a text without words,
null included, has fingerprint zero and is linked like any other.

Two fingerprints are linked at ``max_bits`` or fewer differing bits.  Candidate
pairs come from pigeonhole blocks: with the 64 bits cut into ``max_bits + m``
blocks, a linked pair agrees in at least m of them, so joining on every choice
of m blocks misses none.  Equal fingerprints are joined as one.  Rows that
agree on a key are compared in sorted runs; from a run of many close
fingerprints only as many links are kept as hold the group together, and a key
with very many fingerprints is split into pairs of bounded parts.

Each document gets the smallest document id its links lead to.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents, stored
from swipeguard.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one key that are compared in one task.
PART = 4_096
_SLICE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, _SLICE):
        bits = np.unpackbits(hashes[k : k + _SLICE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of every row."""

    def compute(batch) -> dict:
        texts = batch["text"].to_pylist()
        return {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    return map_batches(id_and_text(docs), compute, "doc_id long, fingerprint long")


def block_masks(max_bits: int, n: int) -> list[int]:
    """Signed masks of every choice of blocks, with more and so longer keys the
    more fingerprints there are: a key should have about one fingerprint."""
    shared = 2
    while shared < 5 and 64 * shared // (max_bits + shared) < np.log2(max(n, 1)):
        shared += 1
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [int(np.uint64(sum(c)).astype(np.int64)) for c in combinations(blocks, shared)]


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS, part: int = PART) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within reach."""
    masks = block_masks(max_bits, distinct.count())
    keys = F.array(
        *(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key")) for i, m in enumerate(masks))
    )
    keyed = distinct.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    shared = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")),
    )
    met = (
        keyed.join(shared, ["choice", "key"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("choice", "key", F.explode(meetings).alias("m"), "fingerprint")
        .select("choice", "key", "m.low", "m.high", "fingerprint")
    )
    group = ["choice", "key", "low", "high"]

    def compare(batches):
        rest = None
        for batch in batches:
            columns = np.stack([batch[c].to_numpy().astype(np.int64) for c in [*group, "fingerprint"]])
            if rest is not None:
                columns = np.concatenate([rest, columns], axis=1)
            last = np.flatnonzero((columns[:4] != columns[:4, -1:]).any(0))
            cut = int(last[-1]) + 1 if len(last) else 0
            rest = columns[:, cut:]
            yield _links(columns[:, :cut], max_bits)
        if rest is not None:
            yield _links(rest, max_bits)

    return (
        met.repartition(*group)
        .sortWithinPartitions(*group, "fingerprint")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def _links(columns: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within the runs of equal keys: all of short runs, a spanning
    forest of long ones."""
    prints = columns[4].view(np.uint64)
    edge = np.flatnonzero((columns[:4, 1:] != columns[:4, :-1]).any(0)) + 1
    starts = np.concatenate(([0], edge)) if len(prints) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(prints)))
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    small = np.repeat(sizes <= 16, sizes)
    run = np.repeat(np.arange(len(sizes)), sizes)
    for step in range(1, 16):
        same = (run[step:] == run[:-step]) & small[step:]
        a, b = prints[:-step][same], prints[step:][same]
        near = np.bitwise_count(a ^ b) <= max_bits
        left.append(a[near])
        right.append(b[near])
    for start, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist(), strict=True):
        for a, b in _forest(prints[start : start + size], max_bits):
            left.append(np.full(len(b), a, np.uint64))
            right.append(b)
    a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _forest(prints: np.ndarray, max_bits: int):
    """Breadth-first from each fingerprint not yet reached."""
    unseen = prints
    while len(unseen):
        queue, unseen = [unseen[0]], unseen[1:]
        while queue and len(unseen):
            near = np.bitwise_count(unseen ^ queue[-1]) <= max_bits
            source = queue.pop()
            if near.any():
                yield source, unseen[near]
                queue.extend(unseen[near])
                unseen = unseen[~near]


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    components = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    grouped = stored(
        distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
            "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
        ),
        "fingerprint-components",
    )
    smallest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with only the smallest document id of each group of near
    duplicates; of rows that share this id one stays.  Rows without an id
    cannot be named in a group and all stay."""
    kept = (
        near_duplicates(docs, shingle_words, max_bits)
        .where("doc_id = component_id")
        .select("doc_id")
        .distinct()
    )
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    named = docs.join(kept, "doc_id", "left_semi").withColumn("_row_of_id", first)
    return named.where("_row_of_id = 1").select(*docs.columns).union(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    found = near_duplicates(read_documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
