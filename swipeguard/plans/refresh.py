"""After screening: the combined ledger, moved positions and refreshed profiles.

The load-screen-refresh cycle: screened payments join the history in one
ledger (the later write winning per key), each card's profile position moves
to its last genuine payment, and profiles are rebuilt from the grown ledger
with freshly imported member tables.  Every step writes a new snapshot, so
readers of the previous one are never disturbed and a rerun writes an equal
table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swipeguard.operators.rules import FRAUD, GENUINE
from swipeguard.plans.ledger import build_ledger, history, ledger_union, verdicts_as_ledger_rows
from swipeguard.plans.profile import (
    PROFILE_COLUMNS,
    card_profile_from_ledger,
    profile_inputs,
    starting_profile,
    upsert_profiles,
)
from swipeguard.plans.screening import VERDICT_COLUMNS, payments_of, postcodes_of, screen_payments, verdicts_of
from swipeguard.session import checkpoint_root, reliable_checkpoint
from swipeguard.sources.snapshots import publish_table, replace_snapshot, write_snapshot
from swipeguard.sources.tables import Tables

# Terminals listed by the fraud-terminal report.
TOP_TERMINALS = 100
# Heavy-hitter share of all ledger rows for the terminal report, and the
# share below which a terminal is never reported.
HEAVY_SHARE = 0.001
LIGHT_SHARE = 0.0005
# Terminals that the sketch follows at a time: counts are off by under 0.0001 of all rows.
TRACKED_TERMINALS = 65_536


def last_genuine(verdicts: DataFrame) -> DataFrame:
    """Place and time of each card's last genuine verdict by arrival."""
    return verdicts.where(F.col("status") == F.lit(GENUINE)).groupBy("card_id").agg(
        F.max_by(F.struct("postcode", "transaction_ts"), "seq").alias("last")
    ).select("card_id", "last.postcode", "last.transaction_ts")


def move_positions(profile: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Profile rows with postcode and time moved to the last genuine verdict.

    The last is by arrival (highest seq), even if an earlier verdict has a
    later time and even if its postcode is null.  Cards with verdicts but
    no profile row gain none.
    """
    last = last_genuine(verdicts).select("card_id", F.struct("postcode", "transaction_ts").alias("_last"))
    moved = profile.join(last, "card_id", "left")
    has = F.col("_last").isNotNull()
    return moved.select(
        *[
            F.when(has, F.col("_last.postcode")).otherwise(F.col("postcode")).alias("postcode")
            if c == "postcode"
            else F.when(has, F.col("_last.transaction_ts")).otherwise(F.col("transaction_ts")).alias(
                "transaction_ts"
            )
            if c == "transaction_ts"
            else F.col(c)
            for c in PROFILE_COLUMNS
        ]
    )


def refresh_profiles(
    ledger: DataFrame, old_profile: DataFrame, card_members: DataFrame, member_scores: DataFrame
) -> DataFrame:
    """Profiles rebuilt from ``ledger`` applied over ``old_profile``."""
    new = card_profile_from_ledger(ledger, card_members, member_scores)
    return upsert_profiles(old_profile, new)


def top_fraud_terminals_of(ledger: DataFrame, k: int = TOP_TERMINALS) -> DataFrame:
    per = ledger.groupBy("pos_id").agg(
        F.count(F.when(F.col("status") == F.lit(FRAUD), 1)).alias("n_fraud"),
        F.count(F.lit(1)).alias("n_total"),
    ).where(F.col("n_fraud") > 0)
    top = per.orderBy(F.desc("n_fraud"), F.asc("pos_id")).limit(k)
    # At most k rows remain, so the unpartitioned ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.desc("n_fraud"), F.asc("pos_id")))
    return top.select("pos_id", "n_fraud", "n_total", rank.cast("int").alias("rnk"))


def distinct_cards_per_postcode(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards (HyperLogLog++) and exact rows per postcode."""
    return ledger.where(F.col("postcode").isNotNull()).groupBy("postcode").agg(
        F.approx_count_distinct("card_id", rsd).alias("approx_cards"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def heavy_terminals(
    ledger: DataFrame, heavy: float = HEAVY_SHARE, light: float = LIGHT_SHARE, tracked: int = TRACKED_TERMINALS
) -> DataFrame:
    """Terminals with at least ``heavy`` of all rows, none below ``light``.

    A frequent-items sketch counts them in one pass and in bounded memory,
    however many terminals there are: it follows ``tracked`` of them at a time
    and is off by at most 3.5 / ``tracked`` of all rows.  The cut sits halfway
    between the two shares.
    """
    most = math.ceil(1 / light)
    sketch = F.expr(f"approx_top_k(pos_id, {most}, {tracked}) FILTER (WHERE pos_id IS NOT NULL)")
    counted = ledger.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    found = counted.select("n", F.explode("top").alias("terminal")).select(
        "n", F.col("terminal.item").alias("pos_id"), F.col("terminal.count").alias("approx_n")
    )
    return found.where(F.col("approx_n") >= F.lit((heavy + light) / 2.0) * F.col("n")).drop("n")


# -- jobs over a folder of tables ------------------------------------------------

def history_ledger_once(spark: SparkSession, folder: str) -> DataFrame:
    """The history ledger, materialised once for a job that reads it twice."""
    return reliable_checkpoint(build_ledger(history(Tables(spark, folder))))


def combined_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """History ledger plus screened payments."""
    ledger = history_ledger_once(spark, folder)
    verdicts = verdicts_of(spark, folder, ledger=ledger, with_inputs=False)
    return ledger_union(ledger, verdicts_as_ledger_rows(verdicts))


def profile_position_sink(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Move profile positions after screening and write a new profile snapshot."""
    root = target_root or checkpoint_root(spark)
    history_ledger = history_ledger_once(spark, folder)
    start = reliable_checkpoint(starting_profile(spark, folder, history_ledger))
    verdicts = screen_payments(payments_of(spark, folder), start, postcodes_of(spark, folder), with_inputs=False)
    moved = move_positions(start, verdicts)
    path = write_snapshot(moved, root, "look_up_table")
    return publish_table(spark, "look_up_table", path)


def screened_state(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What a profile build after screening starts from: the combined ledger,
    the moved profile table and freshly imported members and scores.

    Verdicts are computed once and written; ledger and profile are both
    derived from that snapshot.
    """
    history_ledger = history_ledger_once(spark, folder)
    start = reliable_checkpoint(starting_profile(spark, folder, history_ledger))
    verdicts = screen_payments(payments_of(spark, folder), start, postcodes_of(spark, folder), with_inputs=False)
    verdict_path = write_snapshot(verdicts.select(*VERDICT_COLUMNS), root, "verdicts")
    verdicts = spark.read.parquet(verdict_path)
    members, scores = profile_inputs(Tables(spark, folder))
    return (
        ledger_union(history_ledger, verdicts_as_ledger_rows(verdicts)),
        move_positions(start, verdicts),
        replace_snapshot(spark, members, root, "card_member"),
        replace_snapshot(spark, scores, root, "member_score"),
    )


def profile_refresh(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Rebuild profiles from the combined ledger over the moved profile table.

    The member tables are imported afresh before the build and published with it.
    """
    root = target_root or checkpoint_root(spark)
    path = write_snapshot(refresh_profiles(*screened_state(spark, folder, root)), root, "look_up_table")
    return publish_table(spark, "look_up_table", path)


def top_fraud_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred terminals with the most fraud-labelled rows in the combined ledger, ranked."""
    return top_fraud_terminals_of(combined_ledger(spark, folder))


def approx_distinct_cards_per_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards (HyperLogLog++) and exact rows per postcode in the combined ledger."""
    return distinct_cards_per_postcode(combined_ledger(spark, folder))


def approx_top_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals holding at least a set share of the combined ledger's rows, with their counts."""
    return heavy_terminals(combined_ledger(spark, folder))
