"""Segmented windows equal plain per-key windows, hot key included."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swipeguard.operators.ordered import (
    CONTEXT,
    SEGMENT,
    ascending,
    rank_in_order,
    running_before,
    segment,
    segment_window,
    with_lookback,
)


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: one key holds most rows; ties in time and amount occur.
    rnd = random.Random(7)
    rows = []
    t0 = datetime(2024, 1, 1)
    for i in range(3000):
        key = "HOT" if i % 10 < 7 else f"K{i % 37}"
        ts = t0 + timedelta(minutes=rnd.randint(0, 400))
        amount = None if i % 53 == 0 else float(rnd.choice([5, 10, 10, 20, 35]))
        rows.append((key, i, ts, amount))
    return spark.createDataFrame(rows, "k string, seq long, ts timestamp, amount double")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rank_matches_plain_window(skewed):
    order = [F.col("ts").desc(), F.col("amount").desc_nulls_last()]
    plain = skewed.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(*order)))
    split = rank_in_order(skewed, "k", order, "r", n_segments=9)
    assert _same(plain, split.select(*plain.columns))


@pytest.mark.parametrize("k", [1, 3, 10])
def test_lookback_frames_match_plain_window(skewed, k):
    order = ["ts", "seq"]
    plain_w = Window.partitionBy("k").orderBy(*order).rowsBetween(-k, -1)
    plain = skewed.select("seq", F.count("amount").over(plain_w).alias("n"),
                          F.sum("amount").over(plain_w).alias("s"))
    rows = with_lookback(segment(skewed, "k", ascending(order), n_segments=11), "k", order, k)
    w = segment_window("k", ascending(order)).rowsBetween(-k, -1)
    split = rows.select("seq", CONTEXT, F.count("amount").over(w).alias("n"),
                        F.sum("amount").over(w).alias("s")).where(~F.col(CONTEXT)).drop(CONTEXT)
    assert _same(plain, split)


def test_running_values_match_plain_window(skewed):
    earlier = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    plain = skewed.select("seq", F.max("ts").over(earlier).alias("m"),
                          F.last("amount", ignorenulls=True).over(earlier).alias("l"))
    seg = segment(skewed, "k", ascending(["seq"]), n_segments=8)
    split = running_before(seg, "k", ["seq"], F.col("ts"), "max", "m")
    split = running_before(split, "k", ["seq"], F.col("amount"), "last", "l")
    assert _same(plain, split.select("seq", "m", "l"))
    assert SEGMENT in seg.columns
