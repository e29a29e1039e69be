from __future__ import annotations

from datetime import datetime, timedelta

from swipeguard.plans.ledger import LEDGER_COLUMNS, ledger_union, published_tables
from swipeguard.plans.ledger_reports import exposures_by_terminal, velocity_by_hour
from swipeguard.plans.refresh import heavy_terminals

START = datetime(2024, 1, 1)


def ledger(spark, rows):
    """(card, terminal, hours after START, status), made up for the tests."""
    full = [(c, p, START + timedelta(hours=h), s) for c, p, h, s in rows]
    return spark.createDataFrame(full, "card_id string, pos_id string, transaction_ts timestamp, status string")


def test_velocity_counts_the_day_after_each_hour(spark):
    rows = [("a", "t", h, "FRAUD") for h in (1, 1.5, 2, 25.9, 26)] + [("a", "t", 1.2, "other"), ("b", "t", 2, "GENUINE")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in velocity_by_hour(ledger(spark, rows)).collect()}

    def hour(h):
        return START + timedelta(hours=h)

    assert got == {
        ("a", hour(1)): (3, 2, 2 / 3, 2),
        ("a", hour(2)): (1, 1, 1.0, 2),
        ("a", hour(25)): (1, 1, 1.0, 1),
        ("a", hour(26)): (1, 1, 1.0, 0),
        ("b", hour(2)): (1, 0, 0.0, 0),
    }


def test_exposure_is_up_to_thirty_days_before_the_first_fraud(spark):
    day = 24
    rows = [
        ("a", "far", 0, "GENUINE"), ("a", "edge", day, "GENUINE"), ("a", "near", 30 * day, "GENUINE"),
        ("a", "near", 29 * day, "GENUINE"), ("a", "x", 31 * day, "FRAUD"), ("a", "same", 31 * day, "GENUINE"),
        ("a", "late", 40 * day, "GENUINE"), ("a", "x", 50 * day, "FRAUD"), ("b", "near", 5, "GENUINE"),
    ]
    got = {r[0]: tuple(r)[1:] for r in exposures_by_terminal(ledger(spark, rows)).collect()}

    def at(d):
        return START + timedelta(days=d)

    assert got == {"edge": (1, 1, 1.0, at(1), at(1)), "near": (1, 2, 0.5, at(29), at(30))}


def test_screened_payment_wins_over_history_with_a_higher_number(spark):
    schema = "row_key string, card_id string, pos_id string, transaction_ts timestamp, member_id string, " \
        "amount double, postcode string, status string, seq long"

    def row(status, seq):
        return ("k", "c", "p", START, "m", 1.0, "z", status, seq)

    history = spark.createDataFrame([row("GENUINE", 900)], schema).select(*LEDGER_COLUMNS)
    streamed = spark.createDataFrame([row("FRAUD", 3), row("GENUINE", 2)], schema).select(*LEDGER_COLUMNS)
    assert [(r["status"], r["seq"]) for r in ledger_union(history, streamed).collect()] == [("FRAUD", 3)]


def test_published_names_last(spark, sf_small, tmp_path):
    counts = [published_tables(spark, sf_small, str(tmp_path / run)).count() for run in ("one", "two")]
    assert counts[0] == counts[1] > 0
    names = [t.name for t in spark.catalog.listTables() if not t.isTemporary]
    assert sorted(n for n in names if n.startswith(("card_transactions", "look_up"))) == ["card_transactions", "look_up_table"]
    place = spark.sql("DESCRIBE EXTENDED spark_catalog.default.look_up_table").where("col_name = 'Location'").first()[1]
    assert "/two/" in place


def test_heavy_terminals_from_a_small_sketch(spark):
    # 20 terminals of 500 rows among 30,000 of one row; the sketch follows far fewer than there are.
    rows = spark.range(40_000).selectExpr("if(id < 10000, concat('busy', id % 20), concat('quiet', id)) as pos_id")
    found = {r["pos_id"]: r["approx_n"] for r in heavy_terminals(rows, 0.01, 0.005, tracked=4096).collect()}
    assert found.keys() == {f"busy{k}" for k in range(20)}
    assert all(abs(n - 500) <= 3.5 / 4096 * 40_000 for n in found.values())
