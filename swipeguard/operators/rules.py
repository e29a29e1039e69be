"""The three screening rules and the order they are tested in.

A payment is FRAUD when the holder's credit score is below 200, else when
the amount exceeds the card's limit, else when reaching the terminal from
the card's last trusted position implies more than 0.25 km/s.  Equality
passes each rule.  ``reason`` names the first rule that hit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeguard.functions.geo import MAX_SPEED_KM_S

# Default threshold of the credit-score rule.
MIN_SCORE = 200

GENUINE = "GENUINE"
FRAUD = "FRAUD"
REASON_SCORE = "score"
REASON_UCL = "ucl"
REASON_SPEED = "speed"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def low_score(score="score", min_score: int = MIN_SCORE) -> Column:
    return _col(score) < F.lit(min_score)


def over_limit(amount="amount", ucl="ucl") -> Column:
    return _col(amount) > _col(ucl)


def too_fast(speed="speed", max_speed: float = MAX_SPEED_KM_S) -> Column:
    return _col(speed) > F.lit(float(max_speed))


def threshold_reason(score="score", amount="amount", ucl="ucl", min_score: int = MIN_SCORE) -> Column:
    """The reason from the two rules that need no per-card state, else null."""
    return (
        F.when(low_score(score, min_score), F.lit(REASON_SCORE))
        .when(over_limit(amount, ucl), F.lit(REASON_UCL))
    )


def cascade_reason(low, over, fast) -> Column:
    """First rule that hit, in rule order; null when none did."""
    return (
        F.when(_col(low), F.lit(REASON_SCORE))
        .when(_col(over), F.lit(REASON_UCL))
        .when(_col(fast), F.lit(REASON_SPEED))
    )


def status_of(reason="reason") -> Column:
    return F.when(_col(reason).isNotNull(), F.lit(FRAUD)).otherwise(F.lit(GENUINE))


def outcome_of(reason="reason") -> Column:
    """The reason, or GENUINE when no rule hit: one label per verdict."""
    return F.coalesce(_col(reason), F.lit(GENUINE))
