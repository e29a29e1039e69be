"""Jobs that load history and screen the message stream into one stored ledger."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.plans.geography import postcode_table_load
from swipeguard.plans.ledger import build_ledger, history
from swipeguard.plans.profile import profile_upsert
from swipeguard.plans.stored_ledger import HISTORY, StoredLedger
from swipeguard.session import new_run_dir
from swipeguard.sources.messages import stream_message_table
from swipeguard.sources.snapshots import publish_table, write_snapshot
from swipeguard.sources.tables import Tables
from swipeguard.streaming.screening import run_screening_stream


def new_ledger(spark: SparkSession) -> StoredLedger:
    """An empty ledger under a name of its own, as each folder of tables has one."""
    return StoredLedger(spark, new_run_dir(spark, "stored_ledger"), f"card_ledger_{uuid.uuid4().hex[:8]}").publish()


def load_history(spark: SparkSession, folder: str, ledger: StoredLedger) -> DataFrame:
    """Store the history ledger; its rows as stored."""
    return ledger.store(build_ledger(history(Tables(spark, folder))), HISTORY)


def screen_into(spark: SparkSession, folder: str, ledger: StoredLedger, loaded: DataFrame) -> None:
    """Screen the message table as a stream; each micro-batch joins the ledger.

    Profiles are built from ``loaded``, the history ledger."""
    root = new_run_dir(spark, "screening_into_ledger")
    profile = profile_upsert(spark, folder, target_root=root, ledger=loaded)
    postcodes = postcode_table_load(spark, folder, target_root=root)
    run_screening_stream(
        spark, stream_message_table(spark, folder), profile, postcodes,
        os.path.join(root, "out"), os.path.join(root, "checkpoint"), ledger=ledger,
    )


def ledger_union_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the history load and every micro-batch of the screening stream into one ledger snapshot."""
    ledger = new_ledger(spark)
    screen_into(spark, folder, ledger, load_history(spark, folder, ledger))
    merged = ledger.merge()
    if merged is not None:
        merged.createOrReplaceTempView("card_transactions")
        return merged
    return publish_table(spark, "card_transactions", write_snapshot(ledger.rows(), ledger.root, "card_transactions"))


def streamed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger after a history load and the screening stream."""
    ledger = new_ledger(spark)
    screen_into(spark, folder, ledger, load_history(spark, folder, ledger))
    return ledger.rows()


def live_ranking_view(spark: SparkSession, folder: str) -> DataFrame:
    """What the ranking view shows after the history load (reading 1) and after the screening stream (reading 2)."""
    ledger = new_ledger(spark)

    def reading(number: int) -> DataFrame:
        return ledger.ranking().withColumn("reading", F.lit(number))

    loaded = load_history(spark, folder, ledger)
    # Stored, since the view goes on to show later loads.
    first = spark.read.parquet(write_snapshot(reading(1), ledger.root, "readings"))
    screen_into(spark, folder, ledger, loaded)
    columns = ["reading", "row_key", "card_id", "member_id", "amount", "transaction_ts", "postcode", "ranking"]
    return first.union(reading(2)).select(*columns)
