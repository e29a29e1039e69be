"""Table snapshots on shared storage.

Keyed tables (ledger, profiles, member copies) are stored as immutable
Parquet snapshots: every write goes to a new folder and the published name is
repointed afterwards, so a query reading the previous snapshot never sees a
half-written one.  Re-running a job writes an equal snapshot.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from swipeguard.session import STORED


def snapshot_path(root: str, name: str) -> str:
    return os.path.join(root, name, f"snapshot-{uuid.uuid4().hex[:16]}")


def write_snapshot(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder under ``root/name`` and return it."""
    path = snapshot_path(root, name)
    writer = df.write.mode("errorifexists").options(**STORED)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_snapshot(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace what ``name`` shows with a fresh extract of ``df``.

    The extract goes to a new folder and the name is repointed to it; the
    previous folder is left in place for whoever still reads it.
    """
    return publish_table(spark, name, write_snapshot(df, root, name))


def publish_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a snapshot under a SQL name and return it as a DataFrame.

    The name is a session view over the snapshot folder, so repeating the
    call simply repoints it.
    """
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def point_table(spark: SparkSession, name: str, path: str, ddl_columns: str) -> DataFrame:
    """Declare a catalog table over a Parquet folder, or point it there.

    The name is qualified, since a session view may have the same one."""
    table = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
