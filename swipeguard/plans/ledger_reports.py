"""Reports over the combined ledger: bursts before fraud, stolen card data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeguard.plans.refresh import combined_ledger

HOUR_S = 3600
EXPOSURE_S = 30 * 86400


def velocity_by_hour(ledger: DataFrame) -> DataFrame:
    """Payments per card and hour, and the card's frauds of the day after it.

    Rows are counted before the window, so a card brings at most one row an
    hour to it, however busy it is."""
    hours = ledger.groupBy("card_id", F.date_trunc("hour", "transaction_ts").alias("hour_start")).agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "FRAUD").alias("n_fraud")
    )
    next_day = (
        Window.partitionBy("card_id").orderBy(F.unix_seconds("hour_start")).rangeBetween(HOUR_S, 24 * HOUR_S)
    )
    return hours.select(
        "*",
        (F.col("n_fraud") / F.col("n")).alias("fraud_share"),
        F.coalesce(F.sum("n_fraud").over(next_day), F.lit(0)).alias("n_fraud_next_day"),
    )


def exposures_by_terminal(ledger: DataFrame) -> DataFrame:
    """Terminals with genuine payments of cards up to 30 days before their first fraud."""
    first_fraud = (
        ledger.where(F.col("status") == "FRAUD").groupBy("card_id").agg(F.min("transaction_ts").alias("fraud_ts"))
    )
    before = F.unix_micros("fraud_ts") - F.unix_micros("transaction_ts")
    exposed = (before > 0) & (before <= EXPOSURE_S * 1_000_000)
    by_card = (
        ledger.where(F.col("status") == "GENUINE")
        .join(first_fraud, "card_id", "left")
        .withColumn("exposure_ts", F.when(exposed, F.col("transaction_ts")))
        .groupBy("pos_id", "card_id")
        .agg(F.min("exposure_ts").alias("first_ts"), F.max("exposure_ts").alias("last_ts"))
    )
    return (
        by_card.groupBy("pos_id")
        .agg(
            F.count("first_ts").alias("n_exposed"),
            F.count("*").alias("n_cards"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .where("n_exposed > 0")
        .select(
            "pos_id", "n_exposed", "n_cards",
            (F.col("n_exposed") / F.col("n_cards")).alias("exposed_share"),
            "first_ts", "last_ts",
        )
    )


def card_velocity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per card and hour with the share of fraud, and the fraud of the following day."""
    return velocity_by_hour(combined_ledger(spark, folder))


def compromised_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals where cards were used shortly before their first fraud."""
    return exposures_by_terminal(combined_ledger(spark, folder))
