"""Views over each card's recent genuine history, the profile's building blocks.

These expose the intermediate steps of the profile build as their own
queries: the genuine rows, their recency ranking, the ten latest rows, the
latest rows, the limit over them, and the member join that shows how a
member with several cards fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators.limits import SIGMAS, upper_control_limit
from swipeguard.operators.ranking import (
    RECENT_DEPTH,
    genuine_filter,
    last_n_genuine,
    latest_genuine,
    recency_rank,
    top_recent,
)
from swipeguard.plans.ledger import HISTORY_AND_LEDGER_CTES, build_ledger, history
from swipeguard.sources.members import scan_card_members, scan_member_scores
from swipeguard.sources.tables import Tables


def _genuine(spark: SparkSession, folder: str) -> DataFrame:
    return genuine_filter(build_ledger(history(Tables(spark, folder))))


def genuine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows labelled exactly GENUINE, with the profile's columns."""
    return _genuine(spark, folder)


def recency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every genuine row with its rank within its card, most recent first."""
    return recency_rank(_genuine(spark, folder)).select(
        "row_key", "card_id", "member_id", "amount", "transaction_ts", "postcode", "ranking"
    )


def ten_latest_genuine(spark: SparkSession, folder: str, n: int = RECENT_DEPTH) -> DataFrame:
    """Each card's n latest genuine rows, ties at the cut-off included."""
    return last_n_genuine(top_recent(_genuine(spark, folder), n), n)


def latest_genuine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's rank-1 genuine rows."""
    return latest_genuine(top_recent(_genuine(spark, folder), 1))


def card_limits(spark: SparkSession, folder: str, sigmas: float = SIGMAS) -> DataFrame:
    """Per card: known amounts among its ten latest and the spending limit."""
    return upper_control_limit(top_recent(_genuine(spark, folder)), sigmas)


def member_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Latest genuine rows joined to scores and member rows by member.

    Inner joins on member_id: every score row and every card_members row of
    the member multiply the latest row, which is how a member's other card
    can lend its details to this card's profile.
    """
    tables = Tables(spark, folder)
    latest = latest_genuine(top_recent(_genuine(spark, folder), 1))
    scores = scan_member_scores(tables.member_scores).select("member_id", "score")
    members = scan_card_members(tables.card_members).select(
        "member_id", F.col("card_id").alias("member_card_id"), "card_purchase_dt", "country", "city"
    )
    return latest.join(scores, "member_id").join(members, "member_id").select(
        "row_key", "card_id", "member_id", "member_card_id", "card_purchase_dt", "country",
        "city", "score",
    )


# -- the same views in plain SQL (DuckDB dialect), for checking ---------------

RECENCY_RANK_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES}
SELECT row_key, card_id, member_id, amount, transaction_ts, postcode,
       CAST(rank() OVER (PARTITION BY card_id ORDER BY transaction_ts DESC, amount DESC NULLS LAST) AS INTEGER)
         AS ranking
FROM ledger WHERE status = 'GENUINE' AND transaction_ts IS NOT NULL
"""

LAST_N_GENUINE_SQL = f"""
SELECT row_key, card_id, amount, transaction_ts, ranking FROM ({RECENCY_RANK_SQL}) WHERE ranking <= 10
"""

UPPER_CONTROL_LIMIT_SQL = f"""
SELECT card_id, count(amount) AS n_amounts, avg(amount) + 3 * stddev_pop(amount) AS ucl
FROM ({RECENCY_RANK_SQL}) WHERE ranking <= 10 GROUP BY card_id
"""


def latest_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's latest genuine rows joined to its member's score rows.

    An inner join on member_id: members without a score row drop out, and a
    member with several score rows multiplies the row.
    """
    tables = Tables(spark, folder)
    latest = latest_genuine(top_recent(_genuine(spark, folder), 1))
    scores = scan_member_scores(tables.member_scores).select("member_id", "score")
    return latest.join(scores, "member_id").select(
        "row_key", "card_id", "member_id", "transaction_ts", "postcode", "score"
    )


def latest_with_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's latest genuine rows joined to the card's spending limit."""
    genuine = _genuine(spark, folder)
    latest = latest_genuine(top_recent(genuine, 1))
    limits = upper_control_limit(top_recent(genuine)).select("card_id", "ucl")
    return latest.join(limits, "card_id").select(
        "row_key", "card_id", "member_id", "transaction_ts", "postcode", "ucl"
    )
