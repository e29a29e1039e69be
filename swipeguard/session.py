"""Session settings the jobs rely on, and where jobs keep their own output.

Times in the data carry no zone and are read as UTC, so every job pins the
session time zone.  Jobs that write snapshots, cut lineage or keep streaming
progress use the shared folder named by ``spark.checkpoint.dir``.  On a local
master with no such setting a fresh private folder is created for the session;
on a cluster the setting is required, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

#: The most that one task reads.  Ledger rows take twenty to fifty times as much
#: memory when they are sorted as they take in a compressed file or shuffle.
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
#: Shuffles start with this many partitions at least; adaptive execution joins small ones.
_SHUFFLE_PARTITIONS = 200
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Partitions of a shuffle for each part that a table is read in.
_PARTITIONS_PER_SPLIT = 5
#: A join keeps one side in memory, instead of sorting both, if no partition of
#: that side is larger.
_HASHED_BYTES = 16 << 20
#: Larger tables are not copied to every task unless a join asks for it: in memory
#: they take many times as much, and one task may meet several.
_COPIED_BYTES = 2 << 20
_COPIED = "spark.sql.autoBroadcastJoinThreshold"

#: How tables that jobs store are compressed.
STORED = {"compression": "zstd"}


def use_utc(spark: SparkSession) -> SparkSession:
    """Read and write times as UTC, keep adaptive execution on and tasks small.

    Tasks grow in number with the tables, not in size.  Smaller sizes that the
    session already has are kept."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for key, most in _TASK_BYTES.items():
        if _bytes(spark, key) > most:
            spark.conf.set(key, str(most))
    spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", str(_HASHED_BYTES))
    if not spark.conf.get(_COPIED).startswith("-") and _bytes(spark, _COPIED) > _COPIED_BYTES:
        spark.conf.set(_COPIED, str(_COPIED_BYTES))
    _widen_shuffles(spark, max(_SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark


def _widen_shuffles(spark: SparkSession, partitions: int) -> None:
    if partitions > int(spark.conf.get(_INITIAL_PARTITIONS, None) or 0):
        spark.conf.set(_INITIAL_PARTITIONS, str(partitions))


def shuffle_for(spark: SparkSession, splits: int) -> None:
    """Let shuffles have enough partitions for a table read in ``splits`` parts,
    so that a larger table makes more tasks and not larger ones."""
    _widen_shuffles(spark, _PARTITIONS_PER_SPLIT * splits)


def range_partitions(spark: SparkSession) -> int:
    """In how many ranges ordered rows are dealt: more for large tables."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wide = int(spark.conf.get(_INITIAL_PARTITIONS, None) or 0)
    return max(usual, wide) if wide > _SHUFFLE_PARTITIONS else usual


def _bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and snapshots."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running "
                "jobs that write snapshots or streaming progress"
            )
        root = tempfile.mkdtemp(prefix="swipeguard-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written once into the session's shared checkpoint folder and read
    from there.  Parquet takes a fraction of the space of ``df.checkpoint()``,
    and later steps read only the columns that they use."""
    path = new_run_dir(df.sparkSession, "stored")
    df.write.options(**STORED).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
