"""Named input tables of a deployment, read from one folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` as exported by the upstream
systems: the history export, the message topic dump, the two member tables,
the postcode file and the previous profile table.  Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from swipeguard.session import shuffle_for, use_utc

CARD_HISTORY = "card_history"
POS_MESSAGES = "pos_messages"
CARD_MEMBERS = "card_members"
MEMBER_SCORES = "member_scores"
POSTCODE_GEO = "postcode_geo"
LOOKUP_SNAPSHOT = "lookup_snapshot"
MEMBER_CONTACTS = "member_contacts"
DISPUTES = "disputes"


FEW_SPLITS = 2


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan of very few partitions over all cores.

    A small table stored as one or two row groups is read by as many tasks;
    spreading it before row-wise parsing lets every core share the work.  A
    table of more splits is large and is never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    shuffle_for(df.sparkSession, splits)
    if splits > FEW_SPLITS:
        return df
    return df.repartition(cores)


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def card_history(self) -> DataFrame:
        return spread(self.read(CARD_HISTORY))

    @property
    def pos_messages(self) -> DataFrame:
        return spread(self.read(POS_MESSAGES))

    @property
    def card_members(self) -> DataFrame:
        return self.read(CARD_MEMBERS)

    @property
    def member_scores(self) -> DataFrame:
        return self.read(MEMBER_SCORES)

    @property
    def postcode_geo(self) -> DataFrame:
        return self.read(POSTCODE_GEO)

    @property
    def lookup_snapshot(self) -> DataFrame:
        return self.read(LOOKUP_SNAPSHOT)

    @property
    def member_contacts(self) -> DataFrame:
        return self.read(MEMBER_CONTACTS)

    @property
    def disputes(self) -> DataFrame:
        return self.read(DISPUTES)
