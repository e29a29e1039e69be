"""Collapse rows that share a key to the one written last.

A keyed store keeps only the last write for each key.  Over immutable files
the same effect is an aggregate per key that keeps the row with the highest
write position.  It is an aggregate (not a ranking window) so Spark combines
map-side before the shuffle, and a key is at most one row after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: str,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the row with the largest ``order``.

    ``order`` must be unique within a key for the result to be determined.
    ``count_as`` adds the number of rows the key had.
    """
    others = [c for c in df.columns if c not in keys]
    # ``order`` leads the struct, so it decides and is shuffled once.
    aggs = [F.max(F.struct(order, *[c for c in others if c != order])).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_last.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
