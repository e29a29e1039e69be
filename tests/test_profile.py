import pytest

from swipeguard.plans import profile, recent
from tests.tables import write_tables


def _history(rows):
    """(card, member, amount, postcode, pos, dt, status) -> numbered lines."""
    return [(i + 1, *r) for i, r in enumerate(rows)]


def _members(*cards):
    return [(c, m, "2015-01-01 00:00:00", p, "Country", "City") for c, m, p in cards]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    day = "10-01-2024"
    h = []
    # P1: population deviation.
    for i, a in enumerate([10, 20, 30]):
        h.append(("P1", "M1", str(a), "A0001", "T1", f"{day} 10:0{i}:00", "GENUINE"))
    # P2: one payment.
    h.append(("P2", "M2", "10", "A0001", "T1", f"{day} 10:00:00", "GENUINE"))
    # P3: more than ten, in time order.
    for i, a in enumerate(range(10, 130, 10)):
        h.append(("P3", "M3", str(a), "A0001", "T1", f"{day} 11:{i:02d}:00", "GENUINE"))
    # P4: nine recent 10s, two older 20s in one second at different terminals.
    for i in range(9):
        h.append(("P4", "M4", "10", "A0001", "T1", f"{day} 12:{i + 10:02d}:00", "GENUINE"))
    h.append(("P4", "M4", "20", "A0001", "T2", f"{day} 12:00:00", "GENUINE"))
    h.append(("P4", "M4", "20", "A0001", "T3", f"{day} 12:00:00", "GENUINE"))
    # P5: tie at rank one, postcodes B and A.
    h.append(("P5", "M5", "50", "B0001", "T1", f"{day} 13:00:00", "GENUINE"))
    h.append(("P5", "M5", "50", "A0001", "T2", f"{day} 13:00:00", "GENUINE"))
    # P6 and P7: two cards of one member.
    h.append(("P6", "M6", "40", "A0001", "T1", f"{day} 14:00:00", "GENUINE"))
    h.append(("P7", "M6", "40", "A0001", "T1", f"{day} 14:00:00", "GENUINE"))
    # P8: noon ranks after the morning.
    h.append(("P8", "M8", "40", "A0001", "T1", f"{day} 11:00:00", "GENUINE"))
    h.append(("P8", "M8", "40", "B0001", "T1", f"{day} 12:30:00", "GENUINE"))
    # P9: mixed layouts; the year-first one is a day later.
    h.append(("P9", "M9", "40", "A0001", "T1", "20-01-2024 10:00:00", "GENUINE"))
    h.append(("P9", "M9", "40", "B0001", "T1", "2024-01-21 10:00:00", "GENUINE"))
    # Q1: only fraud rows; Q2: no score; Q3: no member row.
    h.append(("Q1", "N1", "40", "A0001", "T1", f"{day} 10:00:00", "FRAUD"))
    h.append(("Q2", "N2", "40", "A0001", "T1", f"{day} 10:00:00", "GENUINE"))
    h.append(("Q3", "N3", "40", "A0001", "T1", f"{day} 10:00:00", "GENUINE"))
    members = _members(
        ("P1", "M1", "2019-01-01"), ("P2", "M2", "2019-01-01"), ("P3", "M3", "2019-01-01"),
        ("P4", "M4", "2019-01-01"), ("P5", "M5", "2019-01-01"), ("P6", "M6", "2019-06-06"),
        ("P7", "M6", "2019-07-07"), ("P8", "M8", "2019-01-01"), ("P9", "M9", "2019-01-01"),
        ("Q1", "N1", "2019-01-01"), ("Q2", "N2", "2019-01-01"),
    )
    scores = [(m, 500) for m in ("M1", "M2", "M3", "M4", "M5", "M6", "M8", "M9", "N1", "N3")]
    old = [("OLD", "2018-01-01", "29-12-2023 22:26:51", "X", "2010-01-01", "C", "c", 99.0, "A0001", 300)]
    folder = write_tables(
        spark, str(tmp_path_factory.mktemp("profile")),
        card_history=_history(h), card_members=members, member_scores=scores, lookup_snapshot=old,
    )
    rows = {r["card_id"]: r for r in profile.card_profile(spark, folder).collect()}
    return folder, rows


def test_population_deviation(built):
    assert built[1]["P1"]["ucl"] == pytest.approx(44.494897, abs=1e-6)


def test_single_payment_limit_is_the_payment(built):
    assert built[1]["P2"]["ucl"] == pytest.approx(10.0)


def test_only_the_ten_latest_count(built):
    assert built[1]["P3"]["ucl"] == pytest.approx(161.168440, abs=1e-6)


def test_ties_at_rank_ten_are_all_included(spark, built):
    assert built[1]["P4"]["ucl"] == pytest.approx(23.389020, abs=1e-6)
    ten = recent.ten_latest_genuine(spark, built[0]).where("card_id = 'P4'").count()
    assert ten == 11


def test_tie_at_rank_one_takes_lowest_postcode(spark, built):
    assert built[1]["P5"]["postcode"] == "A0001"
    assert recent.latest_genuine_rows(spark, built[0]).where("card_id = 'P5'").count() == 2


def test_member_with_two_cards_keeps_each_cards_details(built):
    assert built[1]["P6"]["card_purchase_dt"] == "2019-06-06"
    assert built[1]["P7"]["card_purchase_dt"] == "2019-07-07"


def test_noon_and_mixed_layouts_rank_by_real_time(built):
    assert built[1]["P8"]["postcode"] == "B0001"
    assert built[1]["P9"]["postcode"] == "B0001"


def test_cards_without_usable_inputs_get_no_profile(built):
    assert not {"Q1", "Q2", "Q3"} & set(built[1])


def test_upsert_keeps_old_cards_and_is_idempotent(spark, built):
    folder, rows = built
    up = {r["card_id"]: r for r in profile.starting_profile(spark, folder).collect()}
    assert set(up) == set(rows) | {"OLD"}
    assert str(up["OLD"]["transaction_ts"]) == "2023-12-29 22:26:51"
    again = profile.upsert_profiles(profile.starting_profile(spark, folder), profile.card_profile(spark, folder))
    assert again.count() == len(up)


def test_refresh_imports_members_afresh_and_keeps_every_card(spark, sf_small, tmp_path):
    from swipeguard.plans.profile import starting_profile
    from swipeguard.plans.refresh import profile_refresh
    from swipeguard.sources.tables import Tables

    refreshed = profile_refresh(spark, sf_small, str(tmp_path)).select("card_id")
    assert spark.table("card_member").count() == Tables(spark, sf_small).card_members.count()
    assert starting_profile(spark, sf_small).select("card_id").exceptAll(refreshed).count() == 0


def test_new_profiles_are_built_once_when_applied(spark):
    columns = ", ".join(f"{c} string" for c in profile.PROFILE_COLUMNS)
    width = len(profile.PROFILE_COLUMNS) - 1
    old = spark.createDataFrame([(c, *["old"] * width) for c in ("a", "b", "b", "c")], columns)
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(len(batch))
            yield batch

    new = spark.createDataFrame([(c, *["new"] * width) for c in ("c", "d")], columns).mapInPandas(count, columns)
    applied = profile.upsert_profiles(old, new).collect()
    assert sorted((r["card_id"], r["ucl"]) for r in applied) == [("a", "old"), ("b", "old"), ("b", "old"), ("c", "new"), ("d", "new")]
    assert built.value == 2
