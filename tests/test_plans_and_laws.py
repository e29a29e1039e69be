from swipeguard.plans import ledger, profile, screening


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_limits_each_card_before_the_shuffle_and_stays_in_the_jvm(spark, sf_small):
    plan = _plan(profile.card_profile(spark, sf_small))
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_postcode_lookup_is_broadcast(spark, sf_small):
    plan = _plan(screening.rule_impossible_travel(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_message_json_is_parsed_once(spark, sf_small):
    plan = _plan(screening.decode_pos_json(spark, sf_small))
    assert plan.count("from_json") == 1


def test_loading_twice_gives_the_same_ledger(spark, sf_odd):
    a = ledger.ledger_bulk_load(spark, sf_odd)
    b = ledger.ledger_bulk_load(spark, sf_odd)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    assert a.select("row_key").distinct().count() == a.count()


def test_upserting_twice_changes_nothing(spark, sf_odd):
    once = profile.starting_profile(spark, sf_odd)
    twice = profile.upsert_profiles(once, profile.card_profile(spark, sf_odd))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    old_cards = profile.read_profile_table(
        spark.read.parquet(f"{sf_odd}/lookup_snapshot.parquet")
    ).select("card_id")
    assert old_cards.exceptAll(once.select("card_id")).count() == 0
