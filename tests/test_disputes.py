from __future__ import annotations

from datetime import date, datetime

from swipeguard.plans.disputes import confirmed_disputes, dispute_corrections, mark_disputed, match_disputes
from swipeguard.plans.ledger import LEDGER_COLUMNS

DISPUTES = "entry_no long, case_id string, entered_at timestamp, state string, card_id string, amount double, posted_on date"
LEDGER = (
    "row_key string, card_id string, pos_id string, transaction_ts timestamp, member_id string, amount double, "
    "postcode string, status string, seq long"
)


def ledger(spark, rows):
    """(key, card, day and hour in May, amount), made up for the tests."""
    full = [(k, c, "p", datetime(2024, 5, d, h), "m", a, "z", "GENUINE", 1) for k, c, (d, h), a in rows]
    return spark.createDataFrame(full, LEDGER)


def test_the_latest_entry_decides(spark):
    noon, one = datetime(2024, 6, 1, 12), datetime(2024, 6, 1, 13)
    day = date(2024, 5, 20)
    log = [
        (5, "rejected later", noon, "confirmed", "a", 1.0, day), (4, "rejected later", one, "rejected", "a", 1.0, day),
        (6, "corrected", one, "opened", "a", 9.0, day), (7, "corrected", one, " Confirmed ", "b", 2.0, day),
        (8, "open", one, None, "a", 1.0, day),
    ]
    found = confirmed_disputes(spark.createDataFrame(log, DISPUTES)).collect()
    assert [tuple(r) for r in found] == [("corrected", "b", 2.0, day)]


def test_matching(spark):
    rows = [
        ("early", "a", (17, 0), 10.0), ("too early", "b", (16, 23), 10.0), ("late", "b", (21, 0), 10.0),
        ("k2", "a", (19, 5), 10.004), ("k1", "a", (19, 5), 10.0), ("other amount", "a", (20, 5), 10.01),
        ("edge", "c", (20, 23), 0.295),
    ]
    cases = [
        ("latest, lowest key", "a", 10.0), ("again", "a", 10.0), ("none in time", "b", 10.0), ("cents", "c", 0.2996),
        ("no card", None, 10.0), ("no amount", "a", None), ("not a number", "a", float("nan")),
    ]
    confirmed = spark.createDataFrame(
        [(*c, date(2024, 5, 20)) for c in cases] + [("no date", "a", 10.0, None), ("first day", "a", 10.0, date(2024, 5, 18))],
        "case_id string, card_id string, amount double, posted_on date",
    )
    payments = ledger(spark, rows)
    matches = match_disputes(confirmed, payments)
    assert {r["case_id"]: r["row_key"] for r in matches.collect()} == {
        "latest, lowest key": "k1", "again": "k1", "none in time": None, "cents": "edge", "no card": None,
        "no amount": None, "not a number": None, "no date": None, "first day": "early",
    }
    corrected = mark_disputed(payments, matches)
    assert corrected.columns == LEDGER_COLUMNS
    status = {r["row_key"]: r["status"] for r in corrected.collect()}
    assert len(status) == 7 and {k for k, s in status.items() if s == "FRAUD"} == {"k1", "edge", "early"}


def test_only_rows_in_question_move_to_be_marked(spark, tmp_path):
    rows = spark.range(5000).selectExpr(
        "concat('k', id) AS row_key", "'a' AS card_id", "'p' AS pos_id", "timestamp_seconds(id) AS transaction_ts",
        "'m' AS member_id", "1D AS amount", "'z' AS postcode", "'GENUINE' AS status", "id AS seq",
    )
    rows.write.parquet(str(tmp_path / "ledger"))
    stored = spark.read.parquet(str(tmp_path / "ledger"))
    matches = spark.createDataFrame([("k7",), ("k7",), (None,), ("k4999",)], "row_key string")
    corrected = mark_disputed(stored, matches)
    assert corrected.count() == 5000
    assert {r["row_key"] for r in corrected.where("status = 'FRAUD'").collect()} == {"k7", "k4999"}
    # Rows that no dispute can mean are read, filtered and handed on in one stage.
    plan = corrected._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "rightHint=(strategy=broadcast)" in plan


def test_ledger_and_profiles_follow_the_disputes(spark, sf_small, tmp_path):
    cases = dispute_corrections(spark, sf_small, str(tmp_path))
    matched = cases.where("row_key IS NOT NULL")
    assert matched.count() > 0
    corrected = spark.table("card_transactions")
    assert matched.join(corrected, "row_key").where("status = 'FRAUD'").count() == matched.count()
    assert spark.table("unmatched_disputes").count() == cases.count() - matched.count()
    profiles = spark.table("look_up_table")
    assert profiles.count() == profiles.select("card_id").distinct().count() > 0
