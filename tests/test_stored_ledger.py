from __future__ import annotations

import random
import uuid

from pyspark.sql import functions as F

from swipeguard.operators.ranking import genuine_filter, recency_rank
from swipeguard.plans import ledger as plain
from swipeguard.plans.refresh import combined_ledger
from swipeguard.plans.stored_ledger import HISTORY, SCREENED, StoredLedger, layers_to_merge
from swipeguard.sources.tables import Tables
from swipeguard.streaming import ledger as jobs

ROWS = (
    "row_key string, card_id string, pos_id string, transaction_ts timestamp, member_id string, amount double, "
    "postcode string, status string, seq bigint"
)


def made_rows(spark, keys, seq: int, status: str = "GENUINE"):
    """Payments made up for the test, one second apart."""
    rows = [(f"k{k}", f"c{k % 3}", "t", None, "m", float(k), "p", status, seq + n) for n, k in enumerate(keys)]
    return spark.createDataFrame(rows, ROWS).withColumn("transaction_ts", F.timestamp_seconds(F.lit(10**9) + F.col("amount")))


def made_ledger(spark, tmp_path) -> StoredLedger:
    return StoredLedger(spark, str(tmp_path), f"ledger_{uuid.uuid4().hex[:8]}").publish()


def shown(ledger: StoredLedger) -> dict:
    return {r["row_key"]: (r["status"], r["seq"]) for r in ledger.rows().collect()}


def test_few_layers_remain_and_none_is_rewritten_often():
    rng = random.Random(1)
    for largest in (1, 100):
        sizes, loaded, written = [], 0, 0
        for _ in range(1000):
            sizes.append(rng.randint(1, largest))
            loaded += sizes[-1]
            merged = layers_to_merge(sizes)
            if len(merged) > 1:
                together = sum(sizes[k] for k in merged)
                written += together
                sizes = [n for k, n in enumerate(sizes) if k not in merged] + [together]
            ordered = sorted(sizes)
            assert all(n >= 2 * sum(ordered[:k]) for k, n in enumerate(ordered))
        assert len(sizes) <= 16 and written <= 16 * loaded


def test_views_follow_loads_in_any_session_and_repeats_change_nothing(spark, tmp_path):
    ledger = made_ledger(spark, tmp_path)
    assert shown(ledger) == {}
    ledger.store(made_rows(spark, range(20), 1000), HISTORY)
    ranks = {r["row_key"]: r["ranking"] for r in spark.newSession().table(f"{ledger.name}_ranking").collect()}
    assert ranks["k19"] == ranks["k18"] == ranks["k17"] == 1 and ranks["k1"] == 7
    # A screened payment wins over history, whatever its number; later ones win over it.
    for start in (5, 6):
        ledger.store(made_rows(spark, [19, 3], start, "FRAUD"), SCREENED)
    before = shown(ledger)
    assert before["k19"] == ("FRAUD", 6) and before["k3"] == ("FRAUD", 7) and len(before) == 20
    assert "k19" not in {r["row_key"] for r in spark.newSession().table(f"{ledger.name}_ranking").collect()}
    ledger.store(made_rows(spark, range(20), 1000), HISTORY)
    ledger.store(made_rows(spark, [19, 3], 5, "FRAUD"), SCREENED)
    assert shown(ledger) == before


def test_stop_between_merging_and_dropping_layers(spark, tmp_path, monkeypatch):
    ledger = made_ledger(spark, tmp_path)
    ledger.store(made_rows(spark, range(40), 0), HISTORY)
    ledger.store(made_rows(spark, range(5), 50, "FRAUD"), SCREENED)
    before, layers = shown(ledger), set(ledger.layers())
    assert len(layers) == 2
    statements = spark.sql

    def stopping(statement, *args, **kw):
        if " DROP " in statement:
            raise KeyboardInterrupt
        return statements(statement, *args, **kw)

    monkeypatch.setattr(spark, "sql", stopping)
    try:
        ledger.merge()
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    assert layers < set(ledger.layers()) and shown(ledger) == before
    merged = ledger.merge()
    assert len(ledger.layers()) == 1 and shown(ledger) == before
    assert merged.exceptAll(ledger.rows()).isEmpty() and merged.count() == len(before)
    assert ledger.merge() is None


def test_readings_of_the_ranking_view_equal_batch_results(spark, sf_small):
    readings = jobs.live_ranking_view(spark, sf_small)
    history_ledger = plain.build_ledger(plain.history(Tables(spark, sf_small)))
    for number, rows in enumerate((history_ledger, combined_ledger(spark, sf_small)), start=1):
        got = readings.where(F.col("reading") == number).drop("reading")
        wanted = recency_rank(genuine_filter(rows)).select(*got.columns)
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
    union = jobs.ledger_union_job(spark, sf_small)
    wanted = combined_ledger(spark, sf_small).select(*union.columns)
    assert union.count() == wanted.count() and union.exceptAll(wanted).isEmpty()
