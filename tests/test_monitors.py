"""Streaming monitors against the same figures computed in batch."""

import weakref
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from swipeguard.operators.rules import outcome_of
from swipeguard.plans import screening
from swipeguard.sources.messages import OK, read_message_stream, with_decoded_fields
from swipeguard.sources.tables import Tables
from swipeguard.streaming import monitors

NOON = datetime(2024, 1, 1, 12)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_volume_per_hour(spark, sf_small):
    got = monitors.stream_volume_per_hour(spark, sf_small)
    d = with_decoded_fields(Tables(spark, sf_small).pos_messages)
    ok = F.col("error_class") == F.lit(OK)
    expected = d.groupBy(F.date_trunc("hour", "received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(ok, 1)).alias("n_valid"),
        F.count(F.when(~ok, 1)).alias("n_rejected"),
    )
    cols = ["hour_start", "n", "n_valid", "n_rejected"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_verdict_counts_per_minute(spark, sf_small):
    got = monitors.stream_verdict_counts_per_minute(spark, sf_small)
    v = screening.batch_screening(spark, sf_small)
    expected = v.groupBy(
        F.date_trunc("minute", "transaction_ts").alias("window_start"), outcome_of("reason").alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n"))
    cols = ["window_start", "outcome", "n"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_message_dedup_keeps_first_delivery(spark, sf_odd):
    got = monitors.stream_message_dedup(spark, sf_odd)
    m = Tables(spark, sf_odd).pos_messages
    expected = m.groupBy("value").agg(F.min("seq").alias("seq"))
    assert _rows(got, ["seq"]) == _rows(expected, ["seq"])


def test_message_dedup_holds_one_batch_of_a_text_at_a_time():
    given = []

    def batches():
        for start in (20, 0, 10):
            assert sum(frame() is not None for frame in given) <= 1
            pdf = pd.DataFrame({"seq": range(start + 5, start, -1), "received_at": pd.Timestamp(0), "value": "same"})
            given.append(weakref.ref(pdf))
            yield pdf
            del pdf

    state = SimpleNamespace(hasTimedOut=False, exists=False, update=lambda value: None)
    (first,) = monitors._first_delivery(None)(("digest",), batches(), state)
    assert first["seq"].tolist() == [1]


def test_sessions_match_a_plain_gap_walk(spark, sf_small):
    got = monitors.stream_card_sessions(spark, sf_small)
    pays = screening.payments_of(spark, sf_small).select("card_id", "transaction_ts", "amount").toPandas()
    gap = timedelta(minutes=30)
    expected = []
    for card, g in pays.sort_values(["card_id", "transaction_ts"]).groupby("card_id"):
        start = last = None
        n, total = 0, 0.0
        for ts, amount in zip(g["transaction_ts"], g["amount"]):
            ts = ts.to_pydatetime()
            if last is not None and ts - last > gap:
                expected.append((card, start, last + gap, n, round(total, 6)))
                start, n, total = None, 0, 0.0
            start = start or ts
            last, n, total = ts, n + 1, total + amount
        expected.append((card, start, last + gap, n, round(total, 6)))
    got_rows = sorted(
        (r["card_id"], r["session_start"], r["session_end"], r["n"], round(r["amount"], 6)) for r in got.collect()
    )
    assert got_rows == sorted(expected)


def test_daily_distinct_cards_within_tolerance(spark, sf_small):
    got = {r["day"]: r for r in monitors.approx_daily_distinct_cards(spark, sf_small).collect()}
    exact = screening.payments_of(spark, sf_small).groupBy(F.to_date("transaction_ts").alias("day")).agg(
        F.countDistinct("card_id").alias("cards"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        assert got[r["day"]]["n_payments"] == r["n"]
        assert abs(got[r["day"]]["approx_cards"] - r["cards"]) <= max(1, 0.02 * r["cards"])


def test_burst_alerts_match_sliding_counts(spark, sf_odd):
    got = monitors.stream_card_burst_alerts(spark, sf_odd)
    pays = screening.payments_of(spark, sf_odd)
    w = F.window("transaction_ts", "10 minutes", "1 minute")
    expected = pays.groupBy("card_id", w.alias("w")).agg(F.count(F.lit(1)).alias("n")).where("n >= 5").select(
        "card_id", F.col("w.start").alias("window_start"), "n"
    )
    cols = ["card_id", "window_start", "n"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_only_finished_batches_count(spark, sf_small, tmp_path):
    """The unfinished attempt is made up for the test: it belongs to a later batch."""
    out = str(tmp_path / "out")
    stream = monitors.stream_message_table(spark, sf_small)
    monitors.run_complete(stream.groupBy().count(), out, str(tmp_path / "progress"))
    spark.range(1).selectExpr("id AS count").write.parquet(f"{out}/_batch=999/_attempt=zz")
    assert monitors.read_complete_log(spark, out).first()["count"] == Tables(spark, sf_small).pos_messages.count()


def _two_files(spark, folder, rows):
    """The rows in two files, taken one at a time; texts and cards are made up."""
    schema = "seq long, received_at timestamp, value string"
    for part in rows:
        spark.createDataFrame([(seq, NOON, value) for seq, value in part], schema).coalesce(1).write.mode("append").parquet(folder)
    return read_message_stream(spark, folder, max_files_per_trigger=1)


def test_first_deliveries_over_several_batches(spark, tmp_path):
    rows = [[(2, "a"), (1, "a"), (3, None), (4, "")], [(5, "a"), (6, None), (8, "b"), (7, "b")]]
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    monitors.run_first_deliveries(_two_files(spark, str(tmp_path / "in"), rows), out, progress)
    texts = {r["value"]: r["seq"] for r in monitors.read_additions(spark, out).collect()}
    assert texts == {"a": 1, None: 3, "": 4, "b": 7}
    assert not (tmp_path / "progress" / "state").exists()


def test_bursts_over_several_batches_keep_no_state(spark, tmp_path):
    value = '{"card_id": "7", "pos_id": "1", "amount": 2, "transaction_dt": "01-01-2024 12:0%d:30"}'
    rows = [[(k, value % k) for k in range(3)], [(k, value % k) for k in range(3, 5)]]
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    payments = monitors.decoded_payment_stream(_two_files(spark, str(tmp_path / "in"), rows))
    monitors.run_minute_counts(payments, out, progress)
    alerts = monitors.card_burst_alerts(monitors.read_additions(spark, out)).collect()
    assert len(alerts) == 6 and {(r["n"], r["amount"]) for r in alerts} == {(5, 10.0)}
    assert not (tmp_path / "progress" / "state").exists()
