"""Great-circle distance and implied travel speed.

The distance uses the spherical law of cosines with the nautical-mile
conversion the screening rules were tuned on: one degree of arc is
60 * 1.1515 statute miles, and a mile is 1.609344 km, so one degree is
111.189577 km.  A 6371 km haversine would move verdicts near the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion constants of the distance rule: arc minutes per degree, statute
# miles per nautical mile as the rule writes it, kilometres per statute mile.
MINUTES_PER_DEGREE = 60
MILES_PER_MINUTE = 1.1515
KM_PER_MILE = 1.609344

# Default threshold of the impossible-travel rule, km per second (900 km/h).
MAX_SPEED_KM_S = 0.25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance in km; null when any coordinate is null.

    The cosine is clamped to [-1, 1] so rounding cannot push ``acos`` to NaN
    for two nearly identical points, and identical points give exactly 0.
    The null test comes first because ``least(1, NULL)`` is 1.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    cosine = (
        F.sin(F.radians(lat1)) * F.sin(F.radians(lat2))
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
        * F.cos(F.radians(lon1 - lon2))
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))
    km = F.degrees(F.acos(clamped)) * MINUTES_PER_DEGREE * MILES_PER_MINUTE * KM_PER_MILE
    # Identical points are exactly 0 km apart; the rounded cosine can land a
    # hair below 1 and would otherwise give a few centimetres.
    same = (lat1 == lat2) & (lon1 == lon2)
    return F.when(cosine.isNotNull(), F.when(same, F.lit(0.0)).otherwise(km))


def speed_km_s(distance_km, elapsed_s, same_postcode) -> Column:
    """Implied speed with the screening's rules for missing inputs.

    0 for the same postcode text or an unknown distance; distance over
    elapsed whole seconds otherwise; +infinity for a positive distance in
    zero seconds, and 0 for no distance in zero seconds.
    """
    d, e, same = _col(distance_km), _col(elapsed_s), _col(same_postcode)
    return (
        F.when(same | d.isNull(), F.lit(0.0))
        .when(e == 0, F.when(d > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
        .otherwise(d / e.cast("double"))
    )


def great_circle_km_scalar(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance on Python floats, used inside the per-card fold."""
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    r = math.pi / 180.0
    cosine = (
        math.sin(lat1 * r) * math.sin(lat2 * r)
        + math.cos(lat1 * r) * math.cos(lat2 * r) * math.cos((lon1 - lon2) * r)
    )
    cosine = -1.0 if cosine < -1.0 else (1.0 if cosine > 1.0 else cosine)
    return math.degrees(math.acos(cosine)) * MINUTES_PER_DEGREE * MILES_PER_MINUTE * KM_PER_MILE
