"""Spending limits: mean plus a number of population standard deviations.

The population form (divisor n) is deliberate: a card with a single payment
gets a limit equal to that payment instead of no limit at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default width of the limit, in population standard deviations.
SIGMAS = 3.0


def control_limit(amount="amount", sigmas: float = SIGMAS) -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.avg(a) + F.lit(float(sigmas)) * F.stddev_pop(a)


def upper_control_limit(rows: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Per card: number of known amounts and the limit over them."""
    return rows.groupBy("card_id").agg(
        F.count("amount").alias("n_amounts"),
        control_limit("amount", sigmas).alias("ucl"),
    )
