"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, documents, folder of the tables) and returns a
DataFrame; ``run`` writes each result as a table and hands it to the next.

1. quality     documents that the quality rules reject go
2. lines       later repeats of runs of lines are deleted from the texts
3. near copies one document of each group of near duplicates stays
4. secrets     credentials are masked, copied examples left alone
5. packing     the texts' tokens, with their places in sequences
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from swipeguard.llm.common import read_documents, stored
from swipeguard.llm.host_quality import keep_good_documents
from swipeguard.llm.line_dedup import remove_repeated_lines
from swipeguard.llm.packing import packed_sequences
from swipeguard.llm.secret_scan import redact_documents
from swipeguard.llm.simhash import one_of_each_group


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near copies", near_copies),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
