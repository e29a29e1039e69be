"""Ordered per-key windows that do not put a whole key in one task.

A window partitioned by card sorts all of a card's rows in one task, and one
shared card can hold a large share of all rows.  Here the rows are first
range-partitioned on (key, order): range bounds come from a sample, so a hot
key's rows spread over many partitions, each holding one contiguous,
ordered run of the key (a *segment*; equal sort keys never straddle two).
Windows are then computed per (key, segment) and stitched exactly across
segment boundaries with small per-segment tables:

* ranks: a row's rank is its rank within its segment plus the number of the
  key's rows in earlier segments (``rank_in_order``);
* frames that look back a bounded number of rows (a lag, the ten preceding
  rows): the last ``k`` rows of a segment are copied to the next ``k``
  segments of the same key as context rows, then dropped after the window
  (``with_lookback``); a segment holds at least one row, so ``k`` segments
  back always reach ``k`` rows back;
* running values over everything before a row (a running maximum, the last
  non-null value): the per-segment result is combined with a window over the
  per-segment summaries (``running_before``).

The per-segment tables have one row per (key, segment), and only hot keys
have many segments.  Segment ids are materialised once (a reliable
checkpoint), because the sampled range bounds differ between plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swipeguard.session import range_partitions, reliable_checkpoint

SEGMENT = "_seg"
CONTEXT = "_context"


def segment(df: DataFrame, key: str, order: list[Column], n_segments: int | None = None) -> DataFrame:
    """Range-partition on (key, order) and tag rows with their segment.

    The tagged rows are checkpointed: range bounds come from a sample that
    Spark seeds per plan, so every use of the segments (and any recomputation
    after a lost executor) must read the same materialised assignment.
    """
    n = n_segments or range_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, F.col(key).asc_nulls_first(), *order)
    return reliable_checkpoint(ranged.withColumn(SEGMENT, F.spark_partition_id()))


def segment_window(key: str, order: list[Column]) -> Window:
    return Window.partitionBy(key, SEGMENT).orderBy(*order)


def rank_in_order(df: DataFrame, key: str, order: list[Column], out: str = "ranking",
                  n_segments: int | None = None) -> DataFrame:
    """``rank()`` over (partition by key order by ``order``), hot keys split."""
    seg = segment(df, key, order, n_segments)
    local = seg.withColumn("_local_rank", F.rank().over(segment_window(key, order)))
    sizes = seg.groupBy(key, SEGMENT).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(key, SEGMENT, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (
        local.join(before, [key, SEGMENT])
        .withColumn(out, (F.col("_before") + F.col("_local_rank")).cast("int"))
        .drop("_local_rank", "_before", SEGMENT)
    )


def ascending(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def with_lookback(seg: DataFrame, key: str, order: list[str], k: int) -> DataFrame:
    """Segmented rows plus, per segment, copies of the ``k`` rows before it.

    ``order`` names the ascending order columns (a total order within the
    key).  Copies carry ``CONTEXT`` = true; compute the window over
    (key, segment) and then drop them.
    """
    newest_first = [F.col(n).desc_nulls_last() for n in order]
    tail_rank = F.row_number().over(Window.partitionBy(key, SEGMENT).orderBy(*newest_first))
    # Only a key that crosses a range bound has several segments, so there are
    # fewer such keys than segments and the table can be broadcast.
    parts = seg.select(key, SEGMENT).distinct()
    split_keys = parts.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    tails = seg.join(F.broadcast(split_keys), key, "left_semi").withColumn("_tail", tail_rank).where(F.col("_tail") <= F.lit(k)).drop("_tail")
    # Each tail row serves the next k segments: the key's segments are
    # consecutive and each holds at least one row.
    copies = (
        tails.withColumn("_shift", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn(SEGMENT, F.col(SEGMENT) + F.col("_shift"))
        .drop("_shift")
        .join(parts, [key, SEGMENT], "left_semi")
    )
    # Keep only the k latest copies for each target segment.
    keep = F.row_number().over(Window.partitionBy(key, SEGMENT).orderBy(*newest_first))
    copies = copies.withColumn("_keep", keep).where(F.col("_keep") <= F.lit(k)).drop("_keep")
    return seg.withColumn(CONTEXT, F.lit(False)).unionByName(copies.withColumn(CONTEXT, F.lit(True)))


def _greatest(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _first_present(a: Column, b: Column) -> Column:
    return F.coalesce(a, b)


def running_before(seg: DataFrame, key: str, order: list[str], value: Column, how: str, out: str) -> DataFrame:
    """Add ``out``: the max, or the last non-null, of ``value`` over the key's
    rows strictly before each row (``order`` ascending column names)."""
    local_frame = segment_window(key, ascending(order)).rowsBetween(Window.unboundedPreceding, -1)
    earlier_segments = Window.partitionBy(key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    with_value = seg.withColumn("_v", value)
    segments = seg.select(key, SEGMENT).distinct()
    if how == "max":
        local = F.max("_v").over(local_frame)
        summary = with_value.groupBy(key, SEGMENT).agg(F.max("_v").alias("_seg_v"))
        prior = F.max("_seg_v").over(earlier_segments)
        combine = _greatest
    elif how == "last":
        local = F.last("_v", ignorenulls=True).over(local_frame)
        last_in_segment = F.max_by(F.col("_v"), F.struct(*[F.col(n) for n in order]))
        summary = (
            with_value.where(F.col("_v").isNotNull()).groupBy(key, SEGMENT)
            .agg(last_in_segment.alias("_seg_v"))
            .join(segments, [key, SEGMENT], "right")
        )
        prior = F.last("_seg_v", ignorenulls=True).over(earlier_segments)
        combine = _first_present
    else:
        raise ValueError(f"unknown running value: {how}")
    priors = summary.select(key, SEGMENT, prior.alias("_prior"))
    return (
        with_value.withColumn("_local", local)
        .join(priors, [key, SEGMENT], "left")
        .withColumn(out, combine(F.col("_local"), F.col("_prior")))
        .drop("_v", "_local", "_prior")
    )
