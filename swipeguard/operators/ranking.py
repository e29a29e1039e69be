"""Genuine-payment selection and per-card recency ranking.

The profile looks at each card's genuine ledger rows, most recent first (by
time, then by amount, larger first, unknown amounts last).  Ties share a rank
and leave a gap, so "the ten latest" can hold more than ten rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swipeguard.operators.ordered import rank_in_order
from swipeguard.sources.history import GENUINE

GENUINE_COLUMNS = ["row_key", "card_id", "member_id", "amount", "transaction_ts", "postcode"]

# Default depth of the profile's recent-history window.
RECENT_DEPTH = 10


def is_genuine(status="status") -> Column:
    """Exactly ``GENUINE``: case and surrounding spaces matter."""
    c = F.col(status) if isinstance(status, str) else status
    return c == F.lit(GENUINE)


def genuine_filter(ledger: DataFrame) -> DataFrame:
    """Ledger rows labelled exactly GENUINE, narrowed to the profile's columns."""
    return ledger.where(is_genuine()).select(*GENUINE_COLUMNS)


def recency_window(partition: str = "card_id") -> Window:
    return Window.partitionBy(partition).orderBy(*recency_order())


def recency_order() -> list[Column]:
    return [F.col("transaction_ts").desc(), F.col("amount").desc_nulls_last()]


def recency_rank(genuine: DataFrame) -> DataFrame:
    """Every genuine row with its recency rank within its card (1 = latest).

    Ranking every row needs each card's full order; the rows are split into
    ordered segments so a card with a large share of all rows is ranked by
    many tasks (see ``operators.ordered``).
    """
    return rank_in_order(
        genuine.where(F.col("transaction_ts").isNotNull()), "card_id", recency_order(), "ranking"
    )


def top_recent(genuine: DataFrame, n: int = RECENT_DEPTH) -> DataFrame:
    """Rows ranked ``<= n`` per card, ties at the cut-off included.

    The rank filter directly over the rank window lets Spark apply a
    per-group limit on both sides of the shuffle, so no card ships more
    than its top rows, however many payments it has.
    """
    ranked = genuine.where(F.col("transaction_ts").isNotNull()).withColumn(
        "ranking", F.rank().over(recency_window())
    )
    return ranked.where(F.col("ranking") <= F.lit(n))


def last_n_genuine(ranked: DataFrame, n: int = RECENT_DEPTH) -> DataFrame:
    return ranked.where(F.col("ranking") <= F.lit(n)).select(
        "row_key", "card_id", "amount", "transaction_ts", "ranking"
    )


def latest_genuine(ranked: DataFrame) -> DataFrame:
    """All rank-1 rows per card, ties (same time and amount) included."""
    return ranked.where(F.col("ranking") == F.lit(1)).select(*GENUINE_COLUMNS)
