"""The chunked fold equals a plain sequential loop on random card histories."""

import math

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from swipeguard.functions.geo import great_circle_km_scalar
from swipeguard.operators.fold import fold_cards

# Made-up postcodes: three places close together, one far away, one unknown.
PLACES = {"P0": (0.0, 0.0), "P1": (0.0, 0.01), "P2": (0.0, 0.02), "FAR": (0.0, 9.0), "UNK": (None, None)}

payment = st.tuples(
    st.sampled_from(["c1", "c2", "hot"]),
    st.sampled_from(sorted(PLACES)),
    st.integers(min_value=0, max_value=4000),
)


def loop(rows, start):
    state, out = {}, {}
    for seq, (card, pc, t) in enumerate(rows):
        pos = state.get(card, start)
        lat, lon = PLACES[pc]
        speed = 0.0
        if pos is not None and pos[0] != pc and lat is not None and PLACES[pos[0]][0] is not None:
            d = great_circle_km_scalar(*PLACES[pos[0]], lat, lon)
            el = abs(t - pos[1])
            speed = (math.inf if d > 0 else 0.0) if el == 0 else d / el
        ok = not speed > 0.25
        out[seq] = ok
        if ok:
            state[card] = (pc, t)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(payment, min_size=1, max_size=60), chunk=st.integers(min_value=1, max_value=8))
def test_chunked_fold_equals_loop(spark, rows, chunk):
    start = ("P0", 0)
    data = [
        (card, seq, t, pc, PLACES[pc][0], PLACES[pc][1], True, start[0], start[1], 0.0, 0.0)
        for seq, (card, pc, t) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data,
        "card_id string, seq long, ts_s long, postcode string, lat double, lon double, "
        "i_has boolean, i_postcode string, i_ts_s long, i_lat double, i_lon double",
    )
    got = {r["seq"]: r["genuine"] for r in fold_cards(df, chunk_rows=chunk).collect()}
    assert got == loop(rows, start)
