"""Cardholders' confirmed disputes applied to the ledger.

A confirmed dispute is fraud that screening missed.  The disputed payment raised
its card's spending limit; marking it as fraud and rebuilding the profiles takes
that back.  A dispute names card, amount and posting day, but neither terminal
nor time, so its payment has to be found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.text import ascii_lower
from swipeguard.operators.rules import FRAUD
from swipeguard.plans.ledger import LEDGER_COLUMNS
from swipeguard.plans.refresh import refresh_profiles, screened_state
from swipeguard.session import checkpoint_root, reliable_checkpoint
from swipeguard.sources.snapshots import publish_table, write_snapshot
from swipeguard.sources.tables import Tables

#: A payment is posted on its day or up to so many days later.
POSTING_DAYS = 3
#: Amounts closer than this are the same.
SAME_AMOUNT = 0.005
#: Different short hashes of ledger keys: so many at most are sent to every task.
KEY_HASHES = 1 << 22


def confirmed_disputes(disputes: DataFrame) -> DataFrame:
    """Cases whose latest log entry confirms the fraud, with that entry's values."""
    entry = F.struct("state", "card_id", "amount", "posted_on")
    current = disputes.groupBy("case_id").agg(F.max_by(entry, F.struct("entered_at", "entry_no")).alias("entry"))
    return current.select("case_id", "entry.*").where(ascii_lower(F.trim("state")) == "confirmed").drop("state")


def match_disputes(confirmed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each case with the latest payment it can mean, or nulls.

    Joined on card, day and whole cents, so the payments of a busy card spread
    over many tasks.  Of payments alike in day and amount only the latest can
    match, so a case meets a handful of rows however often an amount recurs.
    """
    preference = F.struct((-F.unix_micros("transaction_ts")).alias("age"), "row_key", "transaction_ts", "status")
    payments = (
        ledger.groupBy("card_id", F.to_date("transaction_ts").alias("day"), F.col("amount").alias("paid"))
        .agg(F.min(preference).alias("payment"))
        .withColumn("cents", F.rint(F.col("paid") * 100))
    )
    cents = F.rint(F.col("amount") * 100)
    days = F.sequence(F.date_sub("posted_on", POSTING_DAYS), F.col("posted_on"))
    wanted = confirmed.select("*", F.explode(days).alias("day")).select(
        "*", F.explode(F.array(cents - 1, cents, cents + 1)).alias("cents")
    )
    found = (
        wanted.join(payments, ["card_id", "day", "cents"])
        .where(F.abs(F.col("paid") - F.col("amount")) < SAME_AMOUNT)
        .groupBy("case_id")
        .agg(F.min("payment").alias("payment"))
    )
    return confirmed.join(found, "case_id", "left").select(
        "case_id", "card_id", "payment.row_key", "payment.transaction_ts", F.col("payment.status").alias("old_status")
    )


def mark_disputed(ledger: DataFrame, matches: DataFrame) -> DataFrame:
    """The ledger with status FRAUD in every matched row.

    Few rows are disputed.  The others are told by a short hash of their key, of
    which every task gets those in question, and are not moved for the join.
    """
    disputed = matches.where("row_key IS NOT NULL").select("row_key", F.lit(FRAUD).alias("_fraud")).distinct()
    short = F.pmod(F.xxhash64("row_key"), F.lit(KEY_HASHES)).alias("_hash")
    hashes = F.broadcast(disputed.select(short).distinct())
    hashed = ledger.select(*LEDGER_COLUMNS, short)
    status = F.coalesce("_fraud", "status").alias("status")
    marked = hashed.join(hashes, "_hash", "left_semi").join(disputed, "row_key", "left")
    return hashed.join(hashes, "_hash", "left_anti").select(*LEDGER_COLUMNS).unionByName(
        marked.select(*[status if c == "status" else c for c in LEDGER_COLUMNS])
    )


def dispute_corrections(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Mark disputed payments as fraud, rebuild the profiles and list each case's payment.

    Publishes the corrected ledger as ``card_transactions``, the profiles as
    ``look_up_table`` and cases without a payment as ``unmatched_disputes``.
    """
    root = target_root or checkpoint_root(spark)
    ledger, old_profile, members, scores = screened_state(spark, folder, root)
    ledger = reliable_checkpoint(ledger)
    cases = match_disputes(confirmed_disputes(Tables(spark, folder).disputes), ledger)
    cases = spark.read.parquet(write_snapshot(cases, root, "dispute_matches"))
    corrected = publish_table(
        spark, "card_transactions", write_snapshot(mark_disputed(ledger, cases), root, "card_transactions")
    )
    profiles = refresh_profiles(corrected, old_profile, members, scores)
    publish_table(spark, "look_up_table", write_snapshot(profiles, root, "look_up_table"))
    unmatched = cases.where("row_key IS NULL").select("case_id", "card_id")
    publish_table(spark, "unmatched_disputes", write_snapshot(unmatched, root, "unmatched_disputes"))
    return cases
