from datetime import datetime

from pyspark.sql import functions as F

from swipeguard.functions.text import (
    format_transaction_time,
    null_marker_to_null,
    parse_decimal,
    parse_transaction_time,
    transaction_key_text,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_accepts_plain_numbers(spark):
    got = _one(spark, ["74.12", "100", " 45.10", "-12.00", "4.51E2", "+3", ".5", "7."], parse_decimal)
    assert got == [74.12, 100.0, 45.10, -12.0, 451.0, 3.0, 0.5, 7.0]


def test_decimal_rejects_everything_else(spark):
    bad = ["", "abc", "NaN", "1,234.50", "12.5.1", "Infinity", "1e400", "0x1A", "\\N", None, "1.5d"]
    assert _one(spark, bad, lambda c: parse_decimal(null_marker_to_null(c))) == [None] * len(bad)


def test_time_day_first_then_year_first(spark):
    got = _one(spark, ["20-01-2024 10:00:00", "2024-01-21 10:00:00", "01-07-2022 12:30:00"],
               parse_transaction_time)
    assert got == [datetime(2024, 1, 20, 10), datetime(2024, 1, 21, 10), datetime(2022, 7, 1, 12, 30)]


def test_time_is_strict(spark):
    bad = ["31-02-2023 10:00:00", "01-07-2022 25:00:00", "1-7-2022 12:17:10", "01-07-2022 12:17",
           "", "01/07/2022 12:17:10", "01-07-2022 12:17:10 ", None]
    assert _one(spark, bad, parse_transaction_time) == [None] * len(bad)


def test_noon_orders_after_morning(spark):
    got = _one(spark, ["01-07-2022 11:00:00", "01-07-2022 12:30:00"], parse_transaction_time)
    assert got[1] > got[0]


def test_row_key_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame(
        [("c1", "p1", datetime(2024, 1, 2, 3, 4, 5)), ("c1", None, datetime(2024, 1, 2, 3, 4, 5))],
        "card_id string, pos_id string, ts timestamp",
    )
    keys = [r[0] for r in df.select(transaction_key_text("card_id", "pos_id", "ts")).collect()]
    assert keys == ["c1~p1~2024-01-02 03:04:05", None]
    text = df.select(format_transaction_time("ts")).first()[0]
    assert text == "2024-01-02 03:04:05"
