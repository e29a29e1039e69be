"""Message intake: decoding outcomes, rejects, redeliveries and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.session import checkpoint_root
from swipeguard.sources.messages import decode_payments, rejected_messages, with_decoded_fields
from swipeguard.sources.snapshots import publish_table, write_snapshot
from swipeguard.sources.tables import Tables

# Payments that reach the system later than this are reported as delayed.
DELAY_THRESHOLD_S = 300


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(payments, rejects): complementary filters over one decode."""
    return decode_payments(messages), rejected_messages(messages)


def malformed_split(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Write undecodable messages to their own rejects snapshot and return them.

    The valid payments continue to screening untouched; the rejects are
    published as ``pos_rejects``.
    """
    root = target_root or checkpoint_root(spark)
    rejects = rejected_messages(Tables(spark, folder).pos_messages)
    path = write_snapshot(rejects, root, "pos_rejects")
    return publish_table(spark, "pos_rejects", path)


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per first failing decode step, or ``ok``."""
    return (
        with_decoded_fields(Tables(spark, folder).pos_messages)
        .groupBy("error_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of byte-identical messages delivered more than once."""
    m = Tables(spark, folder).pos_messages.where(F.col("value").isNotNull())
    return (
        m.groupBy("value")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.expr("(unix_micros(max(received_at)) - unix_micros(min(received_at))) div 1000000").alias("span_s"),
        )
        .where(F.col("n_deliveries") >= 2)
        .select("first_seq", "last_seq", "n_deliveries", "span_s")
    )


def arrival_delays(spark: SparkSession, folder: str, threshold_s: int = DELAY_THRESHOLD_S) -> DataFrame:
    """Payments received more than ``threshold_s`` seconds after they happened."""
    p = decode_payments(Tables(spark, folder).pos_messages, keep=["received_at"])
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("transaction_ts")) / F.lit(1_000_000)
    ).cast("bigint")
    return p.select("seq", "card_id", "transaction_ts", delay.alias("delay_s")).where(
        F.col("delay_s") > F.lit(threshold_s)
    )


# -- the same report in plain SQL (DuckDB dialect), for checking --------------

REDELIVERED_MESSAGES_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_deliveries,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000000 AS span_s
FROM pos_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""
