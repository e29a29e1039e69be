"""Every report over one small deployment, against rows worked out by hand.

Cards, members, payments and messages are made up for the test.  K1 and K2
belong to the scored member M1, K3 to the unscored M3, K9 is only in the old
profile table and K8 is unknown.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from swipeguard.plans import backtest, ledger, profile
from tests.tables import POSTCODE_ROWS, message, write_tables

JAN10, JAN21 = "10-01-2024", "21-01-2024"
T0 = datetime(2024, 1, 21, 10)

HISTORY = [
    (1, "K1", "M1", "10", "A0001", "T1", f"{JAN10} 10:00:00", "GENUINE"),
    (2, "K1", "M1", "30", "A0001", "T1", f"{JAN10} 11:00:00", "GENUINE"),
    (3, "K1", "M1", "900", "A0001", "T2", f"{JAN10} 12:00:00", "FRAUD"),
    (4, "K2", "M1", "50", "Z9999", "T2", "01-02-2023 10:00:00", "GENUINE"),
    (5, "K3", "M3", "70", None, "T2", f"{JAN10} 10:00:00", "GENUINE"),
]
# Card, amount, postcode, time and the expected reason; seq counts from 100.
PAYMENTS = [
    ("K1", 40, "A0001", "10:00:00", None),
    ("K1", 60, "A0001", "10:01:00", "ucl"),
    ("K1", 50, "C0001", "10:02:00", "speed"),
    ("K1", 20, "A0001", "09:00:00", None),
    ("K2", 5, "B0001", "10:00:00", None),
    ("K8", 5, "A0001", "10:00:00", "score"),
    ("K3", 5, "X0000", "10:00:00", "score"),
    ("K9", 5, "A0001", "10:00:00", "score"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    values = [message(card, amount, place, f"{JAN21} {time}") for card, amount, place, time, _ in PAYMENTS]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("reports")),
        card_history=HISTORY,
        pos_messages=[(100 + i, T0 + timedelta(minutes=i), v) for i, v in enumerate([*values, "not json", None])],
        card_members=[(c, m, "2015-01-01", "2019-01-01", "X", "x") for c, m in (("K1", "M1"), ("K2", "M1"), ("K3", "M3"))],
        member_scores=[("M1", 500)],
        postcode_geo=POSTCODE_ROWS,
        lookup_snapshot=[("K9", "2019-01-01", "01-01-2024 00:00:00", "M9", "2015-01-01", "X", "x", 100.0, "A0001", 100)],
    )


POSITION = ["card_id", "postcode", "transaction_ts"]
K1_STORED = ("A0001", "2024-01-10 11:00:00")


def _plain(value):
    if isinstance(value, float):
        return round(value, 3)
    return value if value is None or isinstance(value, (str, int)) else str(value)


def test_labelled_rows_keep_their_own_statistics_when_keys_repeat(spark):
    """Statistics stay with the row they were made for; no lookup by key doubles it."""
    ledger = spark.createDataFrame(
        [("k", "C", "P", 100, "M", 10.0, "A0001", "GENUINE", 1), ("k", "C", "P", 200, "M", 30.0, "A0001", "GENUINE", 2),
         ("k", "C", "P", 300, "M", 50.0, "A0001", "FRAUD", 3), ("k", "C", "P", 400, "M", 70.0, "A0001", "GENUINE", 4)],
        "row_key string, card_id string, pos_id string, at long, member_id string, amount double, postcode string, status string, seq long",
    ).withColumn("transaction_ts", F.timestamp_seconds("at")).drop("at")
    scores = spark.createDataFrame([("M", 500)], "member_id string, score int")
    places = spark.createDataFrame([("A0001", 0.0, 0.0)], "postcode string, lat double, lon double")
    known = backtest.labelled_with_context(ledger, scores, places).orderBy("seq").collect()
    assert [(r["seq"], r["prior_n"], r["prior_mean"]) for r in known] == [(1, 0, None), (2, 1, 10.0), (3, 2, 20.0), (4, 2, 20.0)]
