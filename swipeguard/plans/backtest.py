"""Replaying labelled history through the rules, to measure and tune them.

Every labelled history payment is judged against what was known just before
it: the limit over the card's ten preceding GENUINE-labelled amounts, the
holder's lowest score, and the position of the preceding GENUINE-labelled
payment.  Because the recorded labels (not the rules' own verdicts) decide
what counts as trusted, no recurrence is involved and everything is window
functions over each card's history in (time, seq) order, computed over
ordered segments so a hot card is spread over many tasks.

The threshold sweep evaluates a grid of limit widths and speed thresholds in
one pass: the limit's mean and deviation and the speed do not depend on the
grid, so each row yields one flag per grid point and a single aggregate sums
them, instead of copying rows per grid point.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.geo import MAX_SPEED_KM_S, great_circle_km, speed_km_s
from swipeguard.operators.limits import SIGMAS
from swipeguard.operators.lookups import geocode, sized
from swipeguard.operators.ordered import (
    CONTEXT,
    SEGMENT,
    ascending,
    running_before,
    segment,
    segment_window,
    with_lookback,
)
from swipeguard.operators.ranking import RECENT_DEPTH, is_genuine
from swipeguard.operators.rules import GENUINE, MIN_SCORE, REASON_SCORE, REASON_SPEED, REASON_UCL
from swipeguard.plans.ledger import HISTORY_AND_LEDGER_CTES, build_ledger, history
from swipeguard.session import reliable_checkpoint
from swipeguard.sources.history import FRAUD
from swipeguard.sources.members import scan_member_scores
from swipeguard.sources.postcodes import load_postcodes
from swipeguard.sources.tables import Tables

# Grid of the threshold sweep.
SWEEP_SIGMAS = [2.0, 2.5, 3.0, 3.5, 4.0]
SWEEP_MAX_SPEEDS = [0.1, 0.25, 0.5, 1.0]


# Each card's history order: time, then write position.
ORDER = ["transaction_ts", "seq"]


def rolling_limits(ledger: DataFrame, sigmas: float = SIGMAS, depth: int = RECENT_DEPTH) -> DataFrame:
    """Every genuine row with the limit over the ``depth`` genuine rows before it."""
    g = ledger.where(is_genuine() & F.col("transaction_ts").isNotNull()).select(
        "row_key", "card_id", "transaction_ts", "amount", "seq"
    )
    rows = with_lookback(segment(g, "card_id", ascending(ORDER)), "card_id", ORDER, depth)
    before = segment_window("card_id", ascending(ORDER)).rowsBetween(-depth, -1)
    n = F.count("amount").over(before)
    ucl = F.avg("amount").over(before) + F.lit(float(sigmas)) * F.stddev_pop("amount").over(before)
    return rows.select(
        "row_key", "card_id", "transaction_ts", "amount", CONTEXT,
        n.alias("prior_n"),
        F.when(n > 0, ucl).alias("ucl_before"),
    ).where(~F.col(CONTEXT)).drop(CONTEXT)


def labelled_with_context(ledger: DataFrame, member_scores: DataFrame, postcodes, depth: int = RECENT_DEPTH) -> DataFrame:
    """Labelled rows with the rule inputs known just before each of them.

    Adds score (lowest of the member, else 0), the mean and population
    deviation of the ``depth`` preceding GENUINE amounts (``prior_n`` of
    them), and the speed from the preceding GENUINE row's position.
    """
    rows = ledger.where(F.col("transaction_ts").isNotNull() & F.col("status").isin(GENUINE, FRAUD)).drop("pos_id")
    genuine = is_genuine()
    # Statistics of the genuine sequence up to and including each genuine row.
    g = with_lookback(segment(rows.where(genuine), "card_id", ascending(ORDER)), "card_id", ORDER, depth - 1)
    g_frame = segment_window("card_id", ascending(ORDER)).rowsBetween(-(depth - 1), 0)
    g_stats = g.select(
        *rows.columns, CONTEXT,
        F.count("amount").over(g_frame).alias("_n"),
        F.avg("amount").over(g_frame).alias("_mean"),
        F.stddev_pop("amount").over(g_frame).alias("_std"),
    ).where(~F.col(CONTEXT)).drop(CONTEXT)
    with_stats = g_stats.unionByName(rows.where(~genuine), allowMissingColumns=True)
    # The last genuine row strictly before each row, in (time, seq) order.
    after = F.when(genuine, F.struct(
        F.col("_n").alias("n"), F.col("_mean").alias("mean"), F.col("_std").alias("std"),
        F.col("postcode").alias("postcode"), F.col("transaction_ts").alias("ts"),
    ))
    ctx = running_before(
        segment(with_stats, "card_id", ascending(ORDER)), "card_id", ORDER, after, "last", "_prev"
    ).drop(SEGMENT, "_n", "_mean", "_std")
    scores = scan_member_scores(member_scores).groupBy("member_id").agg(F.min("score").alias("_score"))
    ctx = ctx.join(scores, "member_id", "left")
    postcodes = sized(postcodes)
    ctx = geocode(geocode(ctx.withColumn("prev_postcode", F.col("_prev.postcode")), postcodes, "postcode"),
                  postcodes, "prev_postcode", prefix="prev_")
    has_position = F.col("_prev").isNotNull()
    distance = great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    elapsed = F.abs(F.unix_seconds("transaction_ts") - F.unix_seconds(F.col("_prev.ts")))
    no_position = ~has_position | F.col("_prev.ts").isNull() | F.col("postcode").isNull() | F.col(
        "prev_postcode"
    ).isNull()
    speed = F.when(no_position, F.lit(0.0)).otherwise(
        speed_km_s(distance, elapsed, F.col("postcode") == F.col("prev_postcode"))
    )
    prior_n = F.coalesce(F.col("_prev.n"), F.lit(0))
    return ctx.select(
        "row_key", "seq", "card_id", "transaction_ts", "amount", "status",
        F.coalesce(F.col("_score"), F.lit(0)).alias("score"),
        prior_n.alias("prior_n"),
        F.col("_prev.mean").alias("prior_mean"),
        F.col("_prev.std").alias("prior_std"),
        speed.alias("speed"),
    )


def predicted_reason(sigmas: float, max_speed: float, min_score: int = MIN_SCORE):
    ucl = F.when(F.col("prior_n") > 0, F.col("prior_mean") + F.lit(float(sigmas)) * F.col("prior_std")).otherwise(
        F.lit(0.0)
    )
    return (
        F.when(F.col("score") < F.lit(min_score), F.lit(REASON_SCORE))
        .when(F.col("amount") > ucl, F.lit(REASON_UCL))
        .when(F.col("speed") > F.lit(float(max_speed)), F.lit(REASON_SPEED))
        .otherwise(F.lit(GENUINE))
    )


def backtest(ctx: DataFrame, sigmas: float = SIGMAS, max_speed: float = MAX_SPEED_KM_S) -> DataFrame:
    return ctx.groupBy(
        predicted_reason(sigmas, max_speed).alias("predicted"), F.col("status").alias("label")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total_amount"))


def sweep(ctx: DataFrame, sigmas_grid=SWEEP_SIGMAS, speed_grid=SWEEP_MAX_SPEEDS) -> DataFrame:
    grid = list(itertools.product(sigmas_grid, speed_grid))
    fraud = F.col("status") == F.lit(FRAUD)
    aggs = []
    for i, (s, v) in enumerate(grid):
        flagged = predicted_reason(s, v) != F.lit(GENUINE)
        aggs += [
            F.count(F.when(flagged & fraud, 1)).alias(f"tp{i}"),
            F.count(F.when(flagged & ~fraud, 1)).alias(f"fp{i}"),
            F.count(F.when(~flagged & fraud, 1)).alias(f"fn{i}"),
            F.count(F.when(~flagged & ~fraud, 1)).alias(f"tn{i}"),
        ]
    wide = ctx.agg(*aggs)
    stack = ", ".join(
        f"CAST({s} AS DOUBLE), CAST({v} AS DOUBLE), tp{i}, fp{i}, fn{i}, tn{i}"
        for i, (s, v) in enumerate(grid)
    )
    return wide.selectExpr(f"stack({len(grid)}, {stack}) AS (sigmas, max_speed, tp, fp, fn, tn)")


# -- jobs over a folder of tables ------------------------------------------------

def _context(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    # Stored, since both the genuine rows and all labelled rows are read from it.
    ledger = reliable_checkpoint(build_ledger(history(tables)))
    return labelled_with_context(ledger, tables.member_scores, load_postcodes(tables.postcode_geo))


def rolling_ucl_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every genuine history payment with the limit its card had just before it, from the ten preceding genuine amounts."""
    return rolling_limits(build_ledger(history(Tables(spark, folder))))


def rule_backtest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled history replayed through the rules, each payment judged on what was known before it: counts per (predicted, label)."""
    return backtest(_context(spark, folder))


def rule_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the rules against history labels for a grid of limit widths and speed thresholds."""
    return sweep(_context(spark, folder))



# -- the rolling limit in plain SQL (DuckDB dialect), for checking ------------

ROLLING_UCL_HISTORY_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES}
SELECT row_key, card_id, transaction_ts, amount,
       count(amount) OVER w AS prior_n,
       CASE WHEN count(amount) OVER w > 0 THEN avg(amount) OVER w + 3 * stddev_pop(amount) OVER w END
         AS ucl_before
FROM ledger WHERE status = 'GENUINE' AND transaction_ts IS NOT NULL
WINDOW w AS (PARTITION BY card_id ORDER BY transaction_ts, seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""
