"""Card profiles: the per-card table the screening rules read.

A profile row holds the card's spending limit (mean plus three population
standard deviations of its ten latest genuine amounts, ties at the cut-off
included), its holder's credit score, the holder's details and the place and
time of its latest genuine payment.

The build is one Catalyst plan: the rank filter becomes a per-card limit on
both sides of the shuffle, limit and latest row come from one aggregate over
the top rows, and member tables are reduced to one row per key before they
are joined, so a member holding many cards cannot fan rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swipeguard.functions.text import parse_transaction_time
from swipeguard.operators.limits import SIGMAS, control_limit
from swipeguard.operators.ranking import RECENT_DEPTH, genuine_filter, top_recent
from swipeguard.plans.ledger import (
    HISTORY_AND_LEDGER_CTES,
    LEDGER_FROM_HISTORY_SQL,
    PARSED_HISTORY_SQL,
    build_ledger,
    history,
)
from swipeguard.session import checkpoint_root
from swipeguard.sources.members import scan_card_members, scan_member_scores
from swipeguard.sources.snapshots import publish_table, write_snapshot
from swipeguard.sources.tables import Tables

PROFILE_COLUMNS = [
    "card_id", "card_purchase_dt", "transaction_ts", "member_id", "member_joining_dt",
    "country", "city", "ucl", "postcode", "score",
]


def _nulls_last(*cols: str) -> list:
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    return out


def lowest_scores(member_scores: DataFrame) -> DataFrame:
    """One row per member with any score row; its lowest non-null score."""
    return member_scores.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.min("score").cast("int").alias("score")
    )


def member_detail_choices(card_members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (member, card) and per member: the preferred card_members row.

    Within a group the row with the lowest (card_purchase_dt, country, city)
    wins, nulls last; per member the lowest card_id comes first.
    """
    detail = _nulls_last("card_purchase_dt", "country", "city", "member_joining_dt")
    cm = card_members.where(F.col("member_id").isNotNull())
    own = cm.groupBy("member_id", "card_id").agg(F.min(F.struct(*detail)).alias("own"))
    any_card = cm.groupBy("member_id").agg(
        F.min(F.struct(F.col("card_id").alias("card_id"), *detail)).alias("any")
    )
    return own, any_card


def card_profile_from_ledger(
    ledger: DataFrame,
    card_members: DataFrame,
    member_scores: DataFrame,
    *,
    sigmas: float = SIGMAS,
    depth: int = RECENT_DEPTH,
) -> DataFrame:
    """Build profiles from ledger rows and the typed member tables."""
    genuine = genuine_filter(ledger).where(F.col("transaction_ts").isNotNull())
    top = top_recent(genuine, depth)
    first = F.struct(
        *_nulls_last("postcode", "member_id"), F.col("transaction_ts").alias("transaction_ts")
    )
    per_card = top.groupBy("card_id").agg(
        control_limit("amount", sigmas).alias("ucl"),
        F.min(F.when(F.col("ranking") == 1, first)).alias("first"),
    ).select(
        "card_id", "ucl",
        F.col("first.postcode").alias("postcode"),
        F.col("first.member_id").alias("member_id"),
        F.col("first.transaction_ts").alias("transaction_ts"),
    )
    scores = lowest_scores(member_scores)
    own, any_card = member_detail_choices(card_members)
    joined = (
        per_card.join(scores, "member_id")
        .join(any_card, "member_id")
        .join(own, ["member_id", "card_id"], "left")
    )
    chosen = F.coalesce(
        F.col("own"),
        F.struct(*[F.col(f"any.{f}").alias(f) for f in (
            "_card_purchase_dt_null", "card_purchase_dt", "_country_null", "country",
            "_city_null", "city", "_member_joining_dt_null", "member_joining_dt",
        )]),
    )
    return joined.withColumn("_m", chosen).select(
        "card_id",
        F.col("_m.card_purchase_dt").alias("card_purchase_dt"),
        "transaction_ts",
        "member_id",
        F.col("_m.member_joining_dt").alias("member_joining_dt"),
        F.col("_m.country").alias("country"),
        F.col("_m.city").alias("city"),
        "ucl",
        "postcode",
        "score",
    )


def read_profile_table(snapshot: DataFrame) -> DataFrame:
    """A stored profile table with its text time read as a timestamp.

    The time may be written day-first or year-first; unreadable gives null.
    Every other cell is kept as stored.
    """
    return snapshot.select(
        "card_id", "card_purchase_dt",
        parse_transaction_time(F.col("transaction_dt")).alias("transaction_ts"),
        "member_id", "member_joining_dt", "country", "city",
        F.col("ucl").cast("double").alias("ucl"), "postcode",
        F.col("score").cast("int").alias("score"),
    )


def upsert_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """New rows replace old ones by card; cards only in ``old`` keep their row.

    ``new`` may be a long plan over the whole ledger, so it is used only once."""

    def written(rows: DataFrame, turn: int) -> DataFrame:
        return rows.select(*PROFILE_COLUMNS, F.lit(turn).alias("_turn"))

    last = F.max("_turn").over(Window.partitionBy("card_id"))
    both = written(new, 1).unionByName(written(old, 0)).withColumn("_last", last)
    return both.where(F.col("_turn") == F.col("_last")).select(*PROFILE_COLUMNS)


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Card-by-card comparison of two profile tables."""
    o = old.select(
        "card_id", F.col("ucl").alias("old_ucl"), F.col("score").alias("old_score"),
        F.col("postcode").alias("old_postcode"), F.col("transaction_ts").alias("old_ts"),
        F.lit(True).alias("_in_old"),
    )
    n = new.select(
        "card_id", F.col("ucl").alias("new_ucl"), F.col("score").alias("new_score"),
        F.col("postcode").alias("new_postcode"), F.col("transaction_ts").alias("new_ts"),
        F.lit(True).alias("_in_new"),
    )
    both = o.join(n, "card_id", "full_outer")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    change = (
        F.when(in_old & in_new, F.lit("updated"))
        .when(in_new, F.lit("added"))
        .otherwise(F.lit("kept"))
    )
    moved = in_old & in_new & ~(
        F.col("old_postcode").eqNullSafe(F.col("new_postcode"))
        & F.col("old_ts").eqNullSafe(F.col("new_ts"))
    )
    return both.select(
        "card_id", change.alias("change"), "old_ucl", "new_ucl",
        F.col("old_score").cast("int").alias("old_score"),
        F.col("new_score").cast("int").alias("new_score"),
        moved.alias("moved"),
    )


# -- jobs over a folder of tables ------------------------------------------------

def profile_inputs(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return scan_card_members(tables.card_members), scan_member_scores(tables.member_scores)


def card_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles built from the history ledger and the member tables."""
    tables = Tables(spark, folder)
    members, scores = profile_inputs(tables)
    return card_profile_from_ledger(build_ledger(history(tables)), members, scores)


def card_profile_as_of(spark: SparkSession, folder: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Profiles as they would have been built at ``cutoff`` (UTC)."""
    tables = Tables(spark, folder)
    members, scores = profile_inputs(tables)
    ledger = build_ledger(history(tables)).where(
        F.col("transaction_ts") < F.to_timestamp(F.lit(cutoff))
    )
    return card_profile_from_ledger(ledger, members, scores)


def starting_profile(spark: SparkSession, folder: str, ledger: DataFrame | None = None) -> DataFrame:
    """The stored profile table with freshly built rows applied over it.

    ``ledger`` is the history ledger when the caller has already built it.
    """
    tables = Tables(spark, folder)
    if ledger is None:
        ledger = build_ledger(history(tables))
    members, scores = profile_inputs(tables)
    new = card_profile_from_ledger(ledger, members, scores)
    return upsert_profiles(read_profile_table(tables.lookup_snapshot), new)


def profile_upsert(
    spark: SparkSession, folder: str, target_root: str | None = None, ledger: DataFrame | None = None
) -> DataFrame:
    """Apply new profiles over the stored table and write a new snapshot.

    The previous snapshot is never overwritten, so readers of it are safe;
    the written snapshot is published as ``look_up_table``.
    """
    root = target_root or checkpoint_root(spark)
    path = write_snapshot(starting_profile(spark, folder, ledger), root, "look_up_table")
    return publish_table(spark, "look_up_table", path)


def profile_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Freshly built profiles against the stored profile table, card by card: added, kept or updated, with limits, scores and whether the position moved."""
    tables = Tables(spark, folder)
    return profile_changes(read_profile_table(tables.lookup_snapshot), card_profile(spark, folder))


# -- the same build in plain SQL (DuckDB dialect), for checking ----------------

_PROFILE_FROM_LEDGER_SQL = """
ranked AS (
  SELECT *, rank() OVER (PARTITION BY card_id ORDER BY transaction_ts DESC, amount DESC NULLS LAST) AS ranking
  FROM ledger WHERE status = 'GENUINE' AND transaction_ts IS NOT NULL
),
lim AS (
  SELECT card_id, avg(amount) + 3 * stddev_pop(amount) AS ucl FROM ranked WHERE ranking <= 10 GROUP BY card_id
),
first_row AS (
  SELECT card_id, postcode, member_id, transaction_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY postcode NULLS LAST, member_id NULLS LAST) AS rn
    FROM ranked WHERE ranking = 1
  ) WHERE rn = 1
),
scores AS (SELECT member_id, CAST(min(score) AS INTEGER) AS score FROM member_scores GROUP BY member_id),
detail AS (
  SELECT f.card_id, m.card_purchase_dt, m.member_joining_dt, m.country, m.city,
         row_number() OVER (
           PARTITION BY f.card_id
           ORDER BY (m.card_id = f.card_id) DESC, m.card_id, m.card_purchase_dt NULLS LAST,
                    m.country NULLS LAST, m.city NULLS LAST, m.member_joining_dt NULLS LAST
         ) AS rn
  FROM first_row f JOIN card_members m ON m.member_id = f.member_id
),
profile AS (
  SELECT f.card_id, d.card_purchase_dt, f.transaction_ts, f.member_id, d.member_joining_dt,
         d.country, d.city, l.ucl, f.postcode, s.score
  FROM first_row f
  JOIN lim l ON l.card_id = f.card_id
  JOIN scores s ON s.member_id = f.member_id
  JOIN detail d ON d.card_id = f.card_id AND d.rn = 1
)
"""

CARD_PROFILE_SQL = f"WITH {HISTORY_AND_LEDGER_CTES}, {_PROFILE_FROM_LEDGER_SQL} SELECT * FROM profile"

CARD_PROFILE_AS_OF_SQL = (
    f"WITH history AS ({PARSED_HISTORY_SQL}), full_ledger AS ({LEDGER_FROM_HISTORY_SQL}), "
    "ledger AS (SELECT * FROM full_ledger WHERE transaction_ts < TIMESTAMP '2024-01-01 00:00:00'), "
    f"{_PROFILE_FROM_LEDGER_SQL} SELECT * FROM profile"
)

PROFILE_UPSERT_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES}, {_PROFILE_FROM_LEDGER_SQL},
old AS (
  SELECT card_id, card_purchase_dt,
         COALESCE(
           CASE WHEN regexp_full_match(transaction_dt, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END,
           CASE WHEN regexp_full_match(transaction_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(transaction_dt, '%Y-%m-%d %H:%M:%S') END
         ) AS transaction_ts,
         member_id, member_joining_dt, country, city, ucl, postcode, score
  FROM lookup_snapshot
)
SELECT * FROM profile
UNION ALL
SELECT * FROM old WHERE card_id NOT IN (SELECT card_id FROM profile)
"""
