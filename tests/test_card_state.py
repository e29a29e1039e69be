from __future__ import annotations

import os

import pytest

from swipeguard.plans import profile, screening
from swipeguard.sources.messages import read_message_stream
from swipeguard.sources.postcodes import load_postcodes
from swipeguard.sources.tables import Tables
from swipeguard.streaming.card_state import STATE_STORE, start_card_screening
from tests.test_streaming import _drop_in_order


@pytest.fixture
def own_state_store(spark):
    yield
    spark.conf.unset(STATE_STORE)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_verdicts_equal_the_batch_screen_across_a_restart(spark, request, tmp_path, which, own_state_store):
    folder = request.getfixturevalue(which)
    profile.starting_profile(spark, folder).write.parquet(str(tmp_path / "profile"))
    cards = spark.read.parquet(str(tmp_path / "profile"))
    postcodes = load_postcodes(Tables(spark, folder).postcode_geo)
    drop, out, ck = (str(tmp_path / d) for d in ("drop", "out", "ck"))
    batches = 0
    for start, stop in ((0, 2), (2, 4)):
        _drop_in_order(spark, folder, drop, 4, start, stop)
        messages = read_message_stream(spark, os.path.join(drop, "*"), max_files_per_trigger=1)
        query = start_card_screening(spark, messages, cards, postcodes, out, ck, processing_time=None)
        query.awaitTermination()
        batches += sum(p["numInputRows"] > 0 for p in query.recentProgress)
    assert batches == 4
    streamed, batch = spark.read.parquet(out), screening.batch_screening(spark, folder)
    assert streamed.columns == batch.columns and streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
