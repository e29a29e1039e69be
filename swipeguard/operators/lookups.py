"""Lookups of profile values and postcode coordinates for each payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension this module broadcasts.  The postcode dimension has one
# row per postcode (tens of thousands at most); above the bound the join
# falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


class SizedDimension:
    """A dimension whose row count has been checked once.

    ``df`` carries a broadcast hint when the count is within ``max_rows``;
    otherwise joins against it shuffle (and adaptive execution may still
    switch to a broadcast at run time).
    """

    def __init__(self, df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS):
        self.rows = df.count()
        self.broadcastable = self.rows <= max_rows
        self.df = df

    def join(self, facts: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
        """Join ``dim`` (derived from ``self.df`` by projection) to ``facts``."""
        return facts.join(F.broadcast(dim) if self.broadcastable else dim, on, how)


def sized(dim) -> SizedDimension:
    return dim if isinstance(dim, SizedDimension) else SizedDimension(dim)


def in_memory(profile: DataFrame) -> DataFrame:
    """Profiles to be joined by card, each task holding its share of them.

    There is one row per card, so a task's share is small, and the payments of a
    busy card need not be sorted."""
    return profile.hint("shuffle_hash")


def enrich_thresholds(payments: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the card's limit and score (0 when missing) and ``has_profile``."""
    p = profile.select(
        "card_id",
        F.col("ucl").alias("_ucl"),
        F.col("score").alias("_score"),
        F.lit(True).alias("_has"),
    )
    return payments.join(in_memory(p), "card_id", "left").select(
        *payments.columns,
        F.coalesce(F.col("_ucl"), F.lit(0.0)).alias("ucl"),
        F.coalesce(F.col("_score"), F.lit(0)).cast("int").alias("score"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_profile"),
    )


def enrich_last_position(payments: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the card's stored last postcode and time (null when missing)."""
    p = profile.select(
        "card_id",
        F.col("postcode").alias("last_postcode"),
        F.col("transaction_ts").alias("last_ts"),
    )
    return payments.join(in_memory(p), "card_id", "left")


def enrich_from_profile(payments: DataFrame, profile: DataFrame) -> DataFrame:
    """All that ``enrich_thresholds`` and ``enrich_last_position`` add, in one lookup."""
    p = profile.select(
        "card_id",
        F.struct(
            "ucl", "score", F.col("postcode").alias("last_postcode"), F.col("transaction_ts").alias("last_ts")
        ).alias("_profile"),
    )
    return payments.join(in_memory(p), "card_id", "left").select(
        *payments.columns,
        F.coalesce(F.col("_profile.ucl"), F.lit(0.0)).alias("ucl"),
        F.coalesce(F.col("_profile.score"), F.lit(0)).cast("int").alias("score"),
        F.col("_profile").isNotNull().alias("has_profile"),
        "_profile.last_postcode", "_profile.last_ts",
    )


def geocode(rows: DataFrame, postcodes, column: str = "postcode", prefix: str = "") -> DataFrame:
    """Add ``{prefix}lat`` and ``{prefix}lon`` by exact postcode text.

    ``postcodes`` is the postcode dimension, or a ``SizedDimension`` of it
    so that several lookups share one size check.
    """
    dims = sized(postcodes)
    dim = dims.df.select(
        F.col("postcode").alias(f"_{prefix}pc"),
        F.col("lat").alias(f"{prefix}lat"),
        F.col("lon").alias(f"{prefix}lon"),
    )
    joined = dims.join(rows, dim, rows[column] == dim[f"_{prefix}pc"], "left")
    return joined.drop(f"_{prefix}pc")
