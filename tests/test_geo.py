import math

import pytest
from pyspark.sql import functions as F

from swipeguard.functions.geo import great_circle_km, great_circle_km_scalar, speed_km_s
from swipeguard.operators.fold import travel_step

POINTS = [
    ((0.0, 0.0), (0.0, 1.0), 111.189577),
    ((0.0, 0.0), (0.0, 9.0), 1000.706193),
    ((25.22, -80.0), (25.22, -80.0), 0.0),
]


@pytest.mark.parametrize("a,b,expected", POINTS)
def test_distance_matches_the_rule_constants(spark, a, b, expected):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la1 double, lo1 double, la2 double, lo2 double")
    got = df.select(great_circle_km("la1", "lo1", "la2", "lo2")).first()[0]
    assert got == pytest.approx(expected, abs=1e-6)
    assert great_circle_km_scalar(a[0], a[1], b[0], b[1]) == pytest.approx(expected, abs=1e-6)


def test_distance_is_null_for_unknown_coordinates(spark):
    df = spark.createDataFrame([(None, 1.0, 0.0, 0.0)], "la1 double, lo1 double, la2 double, lo2 double")
    assert df.select(great_circle_km("la1", "lo1", "la2", "lo2")).first()[0] is None


def test_speed_rules(spark):
    rows = [(111.0, 0, False), (0.0, 0, False), (None, 10, False), (100.0, 10, True), (100.0, 400, False)]
    df = spark.createDataFrame(rows, "d double, e long, same boolean")
    got = [r[0] for r in df.select(speed_km_s("d", "e", "same")).collect()]
    assert got == [math.inf, 0.0, 0.0, 0.0, 0.25]


def test_travel_step_boundaries():
    a = (True, "A", 0, 0.0, 0.0)
    # 111.189577 km in 444 s is just above 0.25 km/s; 445 s is just below.
    assert travel_step(a, "B", 444, 0.0, 1.0, 0.25)[1] is False
    assert travel_step(a, "B", 445, 0.0, 1.0, 0.25)[1] is True
    # Unknown postcode coordinates give speed 0, and the payment moves the position.
    speed, ok, pos = travel_step(a, "Z", 1, None, None, 0.25)
    assert (speed, ok, pos[1]) == (0.0, True, "Z")
    # A positive distance in zero seconds is infinitely fast.
    assert travel_step(a, "B", 0, 0.0, 1.0, 0.25)[0] == math.inf
    # No position: nothing to compare against.
    assert travel_step(None, "B", 0, 0.0, 1.0, 0.25)[1] is True
