"""Screening of point-of-sale payments against card profiles.

``screen_payments`` gives every decoded payment a verdict.  The score and
limit rules need only the profile, so they are plain columns.  The travel
rule needs the card's last trusted position, which each genuine payment
moves, so the payments that pass the first two rules go through the per-card
fold in arrival order (see ``operators.fold``).  The stateless variants below
judge every payment against the stored profile alone, which is what a
lookup-only screen would do and what monitoring compares against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.geo import MAX_SPEED_KM_S, great_circle_km, speed_km_s
from swipeguard.functions.text import transaction_key_text
from swipeguard.operators.fold import CHUNK_ROWS, fold_cards
from swipeguard.operators.lookups import (
    enrich_from_profile,
    enrich_last_position,
    enrich_thresholds,
    geocode,
    in_memory,
    sized,
)
from swipeguard.operators.rules import (
    MIN_SCORE,
    REASON_SPEED,
    cascade_reason,
    low_score,
    over_limit,
    status_of,
    threshold_reason,
    too_fast,
)
from swipeguard.plans.profile import starting_profile
from swipeguard.session import reliable_checkpoint
from swipeguard.sources.messages import PAYMENT_COLUMNS, decode_payments
from swipeguard.sources.postcodes import load_postcodes
from swipeguard.sources.tables import Tables

VERDICT_COLUMNS = [
    "seq", "row_key", "card_id", "pos_id", "transaction_ts", "member_id", "amount",
    "postcode", "status", "reason",
]


def profile_positions(profile: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Per profiled card: limit, score and the geocoded stored position."""
    p = profile.select(
        "card_id",
        F.col("ucl").alias("p_ucl"),
        F.col("score").alias("p_score"),
        F.col("postcode").alias("p_postcode"),
        F.col("transaction_ts").alias("p_ts"),
    )
    return geocode(p, postcodes, "p_postcode", prefix="p_")


def screen_payments(
    payments: DataFrame,
    profile: DataFrame,
    postcodes: DataFrame,
    *,
    min_score: int = MIN_SCORE,
    max_speed: float = MAX_SPEED_KM_S,
    chunk_rows: int | None = CHUNK_ROWS,
    with_inputs: bool = True,
) -> DataFrame:
    """One verdict per payment; each card judged in ``seq`` order.

    Returns VERDICT_COLUMNS plus ``ucl`` and ``score`` as the rules saw them
    (0 when missing), ``speed`` (null where the travel rule was not
    reached) and any columns of ``payments`` beyond the decoded ones.
    Without ``with_inputs``, ``ucl``, ``score`` and ``speed`` are left out and
    less data moves: all branches of the fold then read the same columns.
    """
    inputs = ["ucl", "score"] if with_inputs else []
    postcodes = sized(postcodes)
    prof = profile_positions(profile, postcodes)
    # ``has a position`` means the card has a profile row.
    # Stored once: profile and payments are not computed again for each branch
    # and for each pass of the fold.
    e = reliable_checkpoint(geocode(payments, postcodes, "postcode").join(
        in_memory(prof.withColumn("_has", F.lit(True))), "card_id", "left"
    ).select(
        *payments.columns,
        F.coalesce(F.col("p_ucl"), F.lit(0.0)).alias("ucl"),
        F.coalesce(F.col("p_score"), F.lit(0)).cast("int").alias("score"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("i_has"),
        F.col("p_postcode").alias("i_postcode"),
        F.unix_seconds(F.col("p_ts")).alias("i_ts_s"),
        F.col("p_lat").alias("i_lat"),
        F.col("p_lon").alias("i_lon"),
        F.unix_seconds("transaction_ts").alias("ts_s"),
        "lat", "lon",
    ).withColumn("pre_reason", threshold_reason("score", "amount", "ucl", min_score)))

    decided = e.where(F.col("pre_reason").isNotNull()).select(
        *payments.columns, *inputs,
        F.col("pre_reason").alias("reason"),
        F.lit(None).cast("double").alias("speed"),
    )
    unused = [] if with_inputs else ["ucl", "score"]
    candidates = e.where(F.col("pre_reason").isNull()).drop("pre_reason", *unused)
    folded = fold_cards(candidates, max_speed=max_speed, chunk_rows=chunk_rows)
    judged = folded.select(
        *payments.columns, *inputs,
        F.when(~F.col("genuine"), F.lit(REASON_SPEED)).alias("reason"),
        F.col("speed"),
    )
    both = decided.unionByName(judged)
    return both.select(
        "seq",
        transaction_key_text("card_id", "pos_id", "transaction_ts").alias("row_key"),
        "card_id", "pos_id", "transaction_ts", "member_id", "amount", "postcode",
        status_of("reason").alias("status"),
        "reason", *(["ucl", "score", "speed"] if with_inputs else []),
        *[c for c in payments.columns if c not in PAYMENT_COLUMNS],
    )


def stateless_speed(rows: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Speed from the stored position only (``last_postcode``, ``last_ts``)."""
    postcodes = sized(postcodes)
    g = geocode(geocode(rows, postcodes, "postcode"), postcodes, "last_postcode", prefix="last_")
    distance = great_circle_km(F.col("last_lat"), F.col("last_lon"), F.col("lat"), F.col("lon"))
    elapsed = F.abs(F.unix_seconds("transaction_ts") - F.unix_seconds("last_ts"))
    no_position = (
        F.col("last_ts").isNull() | F.col("postcode").isNull() | F.col("last_postcode").isNull()
    )
    speed = F.when(no_position, F.lit(0.0)).otherwise(
        speed_km_s(distance, elapsed, F.col("postcode") == F.col("last_postcode"))
    )
    return g.withColumn("speed", speed)


# -- jobs over a folder of tables ------------------------------------------------

def payments_of(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return decode_payments(Tables(spark, folder).pos_messages, keep)


def postcodes_of(spark: SparkSession, folder: str) -> DataFrame:
    return load_postcodes(Tables(spark, folder).postcode_geo)


def verdicts_of(
    spark: SparkSession, folder: str, chunk_rows: int | None = CHUNK_ROWS, ledger: DataFrame | None = None,
    with_inputs: bool = True,
) -> DataFrame:
    """Verdicts with the rule inputs (ucl, score, speed) kept, unless told otherwise.

    ``ledger`` is the history ledger when the caller has already built it.
    """
    return screen_payments(
        payments_of(spark, folder), starting_profile(spark, folder, ledger), postcodes_of(spark, folder),
        chunk_rows=chunk_rows, with_inputs=with_inputs,
    )


def batch_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded payment labelled GENUINE or FRAUD, with the rule that hit."""
    return verdicts_of(spark, folder, with_inputs=False).select(*VERDICT_COLUMNS)


def decode_pos_json(spark: SparkSession, folder: str) -> DataFrame:
    """Point-of-sale messages decoded into typed payments (bare or quoted numbers, extra keys ignored); undecodable messages are left out."""
    return payments_of(spark, folder)


def enrich_thresholds_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with its card's limit and credit score from the profile table, 0 when missing, and whether a profile row exists."""
    e = enrich_thresholds(payments_of(spark, folder), starting_profile(spark, folder))
    return e.select("seq", "card_id", "amount", "ucl", "score", "has_profile")


def enrich_last_position_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with its card's stored last postcode and time (null when the card has no profile)."""
    e = enrich_last_position(payments_of(spark, folder), starting_profile(spark, folder))
    return e.select("seq", "card_id", "postcode", "transaction_ts", "last_postcode", "last_ts")


def rule_low_score(spark: SparkSession, folder: str, min_score: int = MIN_SCORE) -> DataFrame:
    """Each payment flagged when the holder's credit score is below the threshold (a missing profile counts as 0)."""
    e = enrich_thresholds(payments_of(spark, folder), starting_profile(spark, folder))
    return e.select("seq", "card_id", "score", low_score("score", min_score).alias("low_score"))


def rule_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment flagged when its amount exceeds the card's limit (a missing limit counts as 0)."""
    e = enrich_thresholds(payments_of(spark, folder), starting_profile(spark, folder))
    return e.select("seq", "card_id", "amount", "ucl", over_limit().alias("over_limit"))


def _stateless_rows(spark: SparkSession, folder: str) -> DataFrame:
    e = enrich_from_profile(payments_of(spark, folder), starting_profile(spark, folder))
    return stateless_speed(e, postcodes_of(spark, folder))


def rule_impossible_travel(spark: SparkSession, folder: str, max_speed: float = MAX_SPEED_KM_S) -> DataFrame:
    """Each payment's implied speed from the card's stored position and whether it breaks the travel rule."""
    s = _stateless_rows(spark, folder)
    return s.select("seq", "card_id", "speed", too_fast("speed", max_speed).alias("too_fast"))


def rule_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment labelled against the stored profile alone (score, then limit, then speed), with no per-card state carried."""
    s = _stateless_rows(spark, folder)
    reason = cascade_reason(low_score("score"), over_limit(), too_fast("speed"))
    return s.select("seq", "card_id", status_of(reason).alias("status"), reason.alias("reason"))
