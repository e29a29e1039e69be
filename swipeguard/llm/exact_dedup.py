"""Exact duplicate texts with a two-pass Bloom filter.

The first pass puts every text's hash into a Bloom filter that also knows
which of its bits were set more than once.  In the second pass a hash whose
bits were all set again may be repeated; only such rows are shuffled and
grouped by their full digest.  All others are known to be unique and pass
straight through.  The filter's size is a parameter: a small one lets more
unique rows through to the grouping, which decides exactly.

Of equal texts the row with the largest document id stays.  A null text equals
an empty one.  Rows that repeat both id and text are counted, and stay or go
together; a null id stays only where no row of its group has an id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, read_documents, stored
from swipeguard.llm.sketch import cells_hit_twice, is_set

#: 2**27 bits, 16 MB: under 2 % of unique texts are grouped at 10 million texts.
FILTER_BITS = 1 << 27


def _filter_cells(bits: int):
    def cells_of(hashes: np.ndarray) -> np.ndarray:
        low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
        return np.concatenate([low % np.uint64(bits), high % np.uint64(bits)]).astype(np.int64)

    return cells_of


def duplicate_groups(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every row as doc_id, keep_id, group_size, kept and text_sha256."""
    digests = stored(
        id_and_text(docs).select(
            "doc_id", F.xxhash64("text").alias("hash"), F.unhex(F.sha2("text", 256)).alias("digest")
        ),
        "text-digests",
    )
    cells_of = _filter_cells(filter_bits)
    again = docs.sparkSession.sparkContext.broadcast(
        cells_hit_twice(digests.select("hash"), cells_of, filter_bits)
    )

    def mark(batches):
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            maybe = is_set(again.value, cells_of(hashes)).reshape(2, -1).all(0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], pa.array(maybe)], names=["doc_id", "digest", "maybe"]
            )

    marked = digests.mapInArrow(mark, "doc_id long, digest binary, maybe boolean")
    unique = marked.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    repeated = marked.where("maybe").select("doc_id", "digest")
    groups = repeated.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = repeated.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return unique.union(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return duplicate_groups(read_documents(spark, folder))
