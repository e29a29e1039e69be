import math
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from swipeguard.operators import lookups
from swipeguard.plans import ledger as ledger_plans
from swipeguard.plans import profile, screening
from swipeguard.plans.refresh import move_positions
from swipeguard.sources.messages import decode_payments
from swipeguard.sources.postcodes import load_postcodes
from swipeguard.sources.tables import Tables
from tests.tables import POSTCODE_ROWS, message, write_tables

DAY = "21-01-2024"
T0 = datetime(2024, 1, 21, 10, 0, 0)

# (card, score, last postcode) of each made-up profile; UCL 100, last time 10:00.
PROFILES = [
    ("S199", 199, "A0001"), ("S200", 200, "A0001"), ("LIM", 500, "A0001"), ("ORD", 199, "A0001"),
    ("FAST", 500, "A0001"), ("SLOW", 500, "A0001"), ("UNK", 500, "A0001"), ("ZERO", 500, "A0001"),
    ("ACOS", 500, "D0001"), ("KEEP", 500, "A0001"), ("MOVE", 500, "A0001"), ("LATE", 500, "A0001"),
    ("DUP", 500, "A0001"),
]

# (card, amount, postcode, time, expected reason) in arrival order.
CASES = [
    ("S199", 50, "A0001", "10:00:00", "score"),
    ("S200", 50, "A0001", "10:00:00", None),
    ("LIM", 100, "A0001", "10:01:00", None),
    ("LIM", 100.01, "A0001", "10:02:00", "ucl"),
    ("ORD", 500, "C0001", "10:00:01", "score"),
    ("FAST", 50, "B0001", "10:07:24", "speed"),
    ("SLOW", 50, "B0001", "10:07:25", None),
    ("NOPROFILE", 50, "A0001", "10:00:00", "score"),
    ("UNK", 50, "99999", "10:00:01", None),
    ("UNK", 50, "C0001", "10:00:02", None),
    ("ZERO", 50, "B0001", "10:00:00", "speed"),
    ("ZERO", 50, "A0001", "10:00:00", None),
    ("ACOS", 50, "E0001", "10:01:00", None),
    ("KEEP", 50, "C0001", "10:10:00", "speed"),
    ("KEEP", 50, "C0001", "10:11:00", "speed"),
    ("KEEP", 50, "A0001", "10:12:00", None),
    ("MOVE", 50, "C0001", "12:00:00", None),
    ("MOVE", 50, "A0001", "12:01:00", "speed"),
    ("LATE", 50, "C0001", "08:00:00", None),
    ("LATE", 50, "A0001", "08:10:00", "speed"),
    ("DUP", 50, "A0001", "10:05:00", None),
    ("DUP", 500, "A0001", "10:05:00", "ucl"),
]


@pytest.fixture(scope="module")
def cases_folder(spark, tmp_path_factory):
    lookup = [
        (c, "2019-01-01", "2024-01-21 10:00:00", "M1", "2015-01-01", "X", "x", 100.0, pc, s)
        for c, s, pc in PROFILES
    ]
    msgs = [
        (1000 + i, T0 + timedelta(seconds=i), message(c, a, pc, f"{DAY} {t}", pos="7001"))
        for i, (c, a, pc, t, _) in enumerate(CASES)
    ]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("screening")),
        pos_messages=msgs, postcode_geo=POSTCODE_ROWS, lookup_snapshot=lookup,
    )


def _reasons(df):
    return [r["reason"] for r in df.orderBy("seq").collect()]


def test_boundary_cases(spark, cases_folder):
    got = _reasons(screening.batch_screening(spark, cases_folder))
    assert got == [c[4] for c in CASES]


def test_chunked_fold_equals_sequential(spark, cases_folder):
    base = screening.verdicts_of(spark, cases_folder, chunk_rows=None)
    chunked = screening.verdicts_of(spark, cases_folder, chunk_rows=1)
    assert _reasons(chunked) == _reasons(base)


def test_duplicate_key_keeps_last_write_in_ledger(spark, cases_folder):
    verdicts = screening.batch_screening(spark, cases_folder)
    empty = ledger_plans.ledger_from_history(spark, cases_folder)
    both = ledger_plans.ledger_union(empty, ledger_plans.verdicts_as_ledger_rows(verdicts))
    dup = both.where("card_id = 'DUP'").collect()
    assert len(dup) == 1 and dup[0]["amount"] == 500 and dup[0]["status"] == "FRAUD"


def test_positions_move_to_last_genuine_by_arrival(spark, cases_folder):
    verdicts = screening.batch_screening(spark, cases_folder)
    moved = {r["card_id"]: r for r in move_positions(profile.starting_profile(spark, cases_folder), verdicts).collect()}
    assert moved["LATE"]["postcode"] == "C0001"
    assert str(moved["LATE"]["transaction_ts"]) == "2024-01-21 08:00:00"
    assert moved["KEEP"]["postcode"] == "A0001"
    assert "NOPROFILE" not in moved


def _km(a, b):
    if a == b:
        return 0.0
    r = math.pi / 180
    c = math.sin(a[0] * r) * math.sin(b[0] * r) + math.cos(a[0] * r) * math.cos(b[0] * r) * math.cos((a[1] - b[1]) * r)
    c = max(-1.0, min(1.0, c))
    return math.degrees(math.acos(c)) * 60 * 1.1515 * 1.609344


def brute_force_verdicts(spark, folder):
    """A plain sequential screen over collected rows, independent of the fold."""
    tables = Tables(spark, folder)
    pays = decode_payments(tables.pos_messages).toPandas().sort_values("seq")
    prof = {r["card_id"]: r for r in profile.starting_profile(spark, folder).collect()}
    geo = {r["postcode"]: (r["lat"], r["lon"]) for r in load_postcodes(tables.postcode_geo).collect()}
    state = {}
    out = {}
    for p in pays.itertuples(index=False):
        pr = prof.get(p.card_id)
        score = (pr["score"] if pr and pr["score"] is not None else 0)
        ucl = (pr["ucl"] if pr and pr["ucl"] is not None else 0.0)
        if p.card_id not in state:
            state[p.card_id] = (pr["postcode"], pr["transaction_ts"]) if pr else None
        pos = state[p.card_id]
        pc = p.postcode if isinstance(p.postcode, str) else None
        if score < 200:
            out[p.seq] = "score"
            continue
        if p.amount > ucl:
            out[p.seq] = "ucl"
            continue
        speed = 0.0
        if pos is not None and pos[1] is not None and pc is not None and pos[0] is not None \
                and pc != pos[0] and pc in geo and pos[0] in geo:
            d = _km(geo[pos[0]], geo[pc])
            ts = p.transaction_ts.to_pydatetime().replace(tzinfo=None)
            el = abs(int((ts - pos[1]).total_seconds()))
            speed = (math.inf if d > 0 else 0.0) if el == 0 else d / el
        if speed > 0.25:
            out[p.seq] = "speed"
        else:
            out[p.seq] = None
            state[p.card_id] = (pc, p.transaction_ts.to_pydatetime().replace(tzinfo=None))
    return out


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_batch_screening_equals_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = brute_force_verdicts(spark, folder)
    got = {r["seq"]: r["reason"] for r in screening.batch_screening(spark, folder).collect()}
    assert got == expected


def test_odd_tables_chunked_fold_equals_sequential(spark, sf_odd):
    base = screening.verdicts_of(spark, sf_odd, chunk_rows=None).select("seq", "reason")
    chunked = screening.verdicts_of(spark, sf_odd, chunk_rows=25).select("seq", "reason")
    assert base.exceptAll(chunked).count() == 0 and chunked.exceptAll(base).count() == 0


def test_stateless_rules_differ_only_where_state_moved(spark, cases_folder):
    cascade = {r["seq"]: r["reason"] for r in screening.rule_cascade(spark, cases_folder).collect()}
    batch = {r["seq"]: r["reason"] for r in screening.batch_screening(spark, cases_folder).collect()}
    # Without carried state MOVE's second payment is judged against A and passes.
    differing = {s for s in batch if batch[s] != cascade[s]}
    assert differing
    assert all(batch[s] == "speed" or cascade[s] == "speed" for s in differing)


def test_one_lookup_adds_what_both_lookups_add(spark):
    payments = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "C")], "seq long, card_id string")
    stored = spark.createDataFrame(
        [("A", 90.0, 300, "A0001", T0), ("B", None, None, None, None)],
        "card_id string, ucl double, score int, postcode string, transaction_ts timestamp",
    )
    both = lookups.enrich_last_position(lookups.enrich_thresholds(payments, stored), stored)
    once = lookups.enrich_from_profile(payments, stored).select(*both.columns)
    assert sorted(once.collect()) == sorted(both.collect())
