"""A payment topic of many partitions, from its records to one ledger.

A topic orders records within a partition only, and a card's payments may
reach several partitions.  Judging them micro-batch by micro-batch would make
the verdicts depend on which partition was read first.  So the stream only
decodes and lands the records, each exactly once, and the landed payments are
then judged in the order in which the topic took them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators.ordered import ascending, rank_in_order
from swipeguard.plans.ledger import LEDGER_COLUMNS, ledger_union, verdicts_as_ledger_rows
from swipeguard.plans.refresh import history_ledger_once, move_positions
from swipeguard.plans.profile import starting_profile
from swipeguard.plans.screening import postcodes_of, screen_payments
from swipeguard.session import checkpoint_root, new_run_dir, reliable_checkpoint, use_utc
from swipeguard.sources.messages import payments_in, rejects_in, stream_table, with_decoded_fields
from swipeguard.sources.snapshots import publish_table, write_snapshot

TOPIC_RECORDS = "topic_records"
RECORD_SCHEMA = (
    "record_no long, topic_partition int, topic_offset long, appended_at timestamp, record_key string, value string"
)
#: Where a record lies in the topic.
PLACE = ["topic_partition", "topic_offset"]
#: The order in which the topic took the records of the table.
RECORD_ORDER = ["appended_at", "record_no"]


def land_records(records: DataFrame, landed: str, checkpoint_dir: str) -> DataFrame:
    """Decode every record that is present now; all that is landed so far.

    Payments and each kind of reject go to folders of their own.  Another run
    with the same folders goes on where the last one stopped.
    """
    decoded = with_decoded_fields(records)
    query = (
        decoded.writeStream.format("parquet").partitionBy("error_class")
        .option("path", landed).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return records.sparkSession.read.schema(decoded.schema).parquet(landed)


def payments_in_turn(landed: DataFrame, order: list[str]) -> DataFrame:
    """Landed payments with ``seq``, each payment's turn within its card.

    ``order`` names columns that order all records, such as the time a record
    was taken and then its partition and offset.
    """
    payments = payments_in(landed.withColumn("seq", F.lit(None)), list(dict.fromkeys([*PLACE, *order]))).drop("seq")
    turns = rank_in_order(payments, "card_id", ascending(order), out="seq")
    return turns.withColumn("seq", F.col("seq").cast("long")).drop(*[c for c in order if c not in PLACE])


def compact_topic(
    spark: SparkSession, folder: str, landed: DataFrame, order: list[str], target_root: str | None = None
) -> DataFrame:
    """Screen the landed payments and write history and verdicts as one ledger.

    Also writes the rejects with their reasons and the profile table with the
    positions that genuine payments moved, and publishes all three.
    """
    root = target_root or checkpoint_root(spark)
    publish_table(spark, "topic_rejects", write_snapshot(rejects_in(landed, *PLACE), root, "topic_rejects"))

    past = history_ledger_once(spark, folder)
    profile = reliable_checkpoint(starting_profile(spark, folder, past))
    judged = screen_payments(payments_in_turn(landed, order), profile, postcodes_of(spark, folder))
    verdicts = spark.read.parquet(write_snapshot(judged, root, "topic_verdicts"))
    publish_table(spark, "look_up_table", write_snapshot(move_positions(profile, verdicts), root, "look_up_table"))
    ledger = ledger_union(past, verdicts_as_ledger_rows(verdicts, *PLACE))
    columns = [c for c in LEDGER_COLUMNS if c != "seq"] + PLACE
    return publish_table(spark, "card_transactions", write_snapshot(ledger.select(*columns), root, "card_transactions"))


def topic_ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the payment topic from its start, screen every payment and write history and verdicts as one ledger."""
    use_utc(spark)
    root = new_run_dir(spark, "topic_ingest")
    records = stream_table(spark, folder, TOPIC_RECORDS, RECORD_SCHEMA)
    landed = land_records(records, os.path.join(root, "landed"), os.path.join(root, "progress"))
    return compact_topic(spark, folder, landed, RECORD_ORDER, root)
