"""What each payment's card did before it, as input for fraud models.

Cards with at most ``CALM_PAYMENTS`` payments are described by windows over the
card's payments, in one shuffle.

For busier cards every feature is a running count or sum.  A payment adds itself one
moment after it was made, and takes itself away when it leaves the hour, the day or the thirty
days that a feature looks back on.  So a value is the sum of all changes before
the payment: the work grows with the number of payments, not with how many of
them lie within a window.

Changes are added up within each card and day, and then over the card's days.  No
task holds more of a card than one row for each second of a day, so a card with a
large share of all payments is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swipeguard.plans.refresh import combined_ledger
from swipeguard.session import reliable_checkpoint

HOUR_S, DAY_S, MONTH_S = 3600, 86_400, 30 * 86_400

#: Windows add up their payments anew for each payment, which is cheap for so many.
CALM_PAYMENTS = 1_000

#: What a change holds.  Money that is taken away again is kept as a decimal, so
#: that nothing is left over; amounts of 10**19 or more are left out of it.
_CHANGES = {
    "n_1h": "bigint", "n_24h": "bigint", "n_postcodes_24h": "bigint", "amount_30d": "decimal(38,9)",
    "total": "double", "n_amounts": "bigint",
}


def _change(after_s: int, **changes: Column) -> Column:
    """Changes that count for payments later than ``after_s`` past ``second``."""
    return F.struct(
        (F.col("second") + after_s).alias("second"),
        *[changes.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in _CHANGES.items()],
    )


def _payment_changes(payments: DataFrame) -> DataFrame:
    n, money = F.col("n"), F.col("money")
    seconds = payments.groupBy("card_id", "second").agg(
        F.count("*").alias("n"),
        F.sum(F.col("amount").try_cast("decimal(28,9)")).alias("money"),
        F.sum("amount").alias("total"),
        F.count("amount").alias("n_amounts"),
    )
    changes = F.array(
        _change(0, n_1h=n, n_24h=n, amount_30d=money, total=F.col("total"), n_amounts=F.col("n_amounts")),
        _change(HOUR_S, n_1h=-n),
        _change(DAY_S, n_24h=-n),
        _change(MONTH_S, amount_30d=-money),
    )
    return seconds.select("card_id", F.inline(changes))


def _postcode_changes(payments: DataFrame) -> DataFrame:
    """A postcode counts from its first use until a day has gone by without one."""
    uses = payments.where("postcode IS NOT NULL").select("card_id", "postcode", "second").distinct()
    by_time = Window.partitionBy("card_id", "postcode").orderBy("second")
    since = F.col("second") - F.lag("second").over(by_time)
    until = F.lead("second").over(by_time) - F.col("second")
    spans = uses.select("card_id", "second", since.alias("since"), until.alias("until"))

    def ends(gap: str) -> Column:
        return F.col(gap).isNull() | (F.col(gap) > DAY_S)

    changes = F.array(
        _change(0, n_postcodes_24h=F.when(ends("since"), 1)),
        _change(DAY_S, n_postcodes_24h=F.when(ends("until"), -1)),
    )
    return spans.select("card_id", F.inline(changes))


def _sums_before(payments: DataFrame) -> DataFrame:
    """Per card and second with a payment: all changes before it, summed."""
    paid = payments.select("card_id", "second", F.col("second").alias("paid")).distinct()
    changes = (
        _payment_changes(payments)
        .unionByName(_postcode_changes(payments))
        .unionByName(paid, allowMissingColumns=True)
        .withColumn("day", F.floor(F.col("second") / DAY_S))
        .repartition("card_id", "day")
        .groupBy("card_id", "day", "second")
        .agg(*[F.sum(c).cast(kind).alias(c) for c, kind in _CHANGES.items()], F.max("paid").alias("paid"))
    )
    days = changes.groupBy("card_id", "day").agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in _CHANGES.items()], F.max("paid").alias("paid")
    )

    def before(rows: DataFrame, window: Window, prefix: str) -> list[Column]:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast(k).alias(prefix + c) for c, k in _CHANGES.items()]
        return [*sums, F.max("paid").over(earlier).alias(f"{prefix}paid")]

    same_day = changes.select(
        "card_id", "day", "second", "paid", *before(changes, Window.partitionBy("card_id", "day").orderBy("second"), "own_")
    ).where("paid IS NOT NULL")
    earlier_days = days.select("card_id", "day", *before(days, Window.partitionBy("card_id").orderBy("day"), "past_"))
    return same_day.join(earlier_days, ["card_id", "day"]).select(
        "card_id", "second",
        *[(F.col(f"own_{c}") + F.col(f"past_{c}")).alias(c) for c in _CHANGES],
        F.coalesce("own_paid", "past_paid").alias("last_paid"),
    )


def _by_windows(payments: DataFrame) -> DataFrame:
    """``payments`` with the sums before each, from windows over whole cards."""
    by_time = Window.partitionBy("card_id").orderBy("second")
    hour, day, month = (by_time.rangeBetween(-s, -1) for s in (HOUR_S, DAY_S, MONTH_S))
    before = by_time.rangeBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy("card_id", "day")
    earlier_in_day = in_day.orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("card_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    # Amounts are added up day by day, as for busy cards, so that both round alike.
    day_total = F.when(F.row_number().over(in_day.orderBy("second")) == 1, F.sum("amount").over(in_day))
    days = payments.repartition("card_id").withColumn("day", F.floor(F.col("second") / DAY_S)).select(
        "*", F.sum("amount").over(earlier_in_day).alias("own_total"), day_total.alias("day_total")
    )
    past_total = F.sum("day_total").over(earlier_days)
    money = F.sum(F.col("amount").try_cast("decimal(28,9)")).over(month)
    first_use = F.min("second").over(Window.partitionBy("card_id", "pos_id"))
    return days.select(
        *payments.columns,
        F.count("*").over(hour).alias("n_1h"),
        F.count("*").over(day).alias("n_24h"),
        F.size(F.collect_set("postcode").over(day)).cast("bigint").alias("n_postcodes_24h"),
        F.coalesce(money, F.lit(0)).cast(_CHANGES["amount_30d"]).alias("amount_30d"),
        (F.coalesce("own_total", F.lit(0.0)) + F.coalesce(past_total, F.lit(0.0))).alias("total"),
        F.count("amount").over(before).alias("n_amounts"),
        F.max("second").over(before).alias("last_paid"),
        F.when(F.col("pos_id").isNotNull(), first_use).alias("first_use"),
    )


def _by_changes(payments: DataFrame) -> DataFrame:
    """The same from running sums of changes, for cards of any size."""
    first_use = payments.groupBy("card_id", "pos_id").agg(F.min("second").alias("first_use"))
    return payments.join(_sums_before(payments), ["card_id", "second"], "left").join(
        first_use, ["card_id", "pos_id"], "left"
    )


def features_before_payment(ledger: DataFrame, calm_payments: int = CALM_PAYMENTS) -> DataFrame:
    """One row per ledger row; payments of the same second don't see each other.

    Ledger times are whole seconds.  The ledger is read several times."""
    payments = ledger.select(
        "row_key", "card_id", "pos_id", "transaction_ts", "amount", "status", "postcode",
        F.unix_seconds("transaction_ts").alias("second"),
    )
    busy_cards = payments.groupBy("card_id").count().where(F.col("count") > calm_payments).select("card_id", F.lit(True).alias("busy"))
    marked = payments.join(F.broadcast(busy_cards), "card_id", "left")
    calm = F.col("busy").isNull() & F.col("card_id").isNotNull() & F.col("second").isNotNull()
    summed = _by_windows(marked.where(calm).drop("busy")).unionByName(_by_changes(marked.where(~calm).drop("busy")))
    return summed.select(
        "row_key", "card_id", "transaction_ts", "amount", "status", "n_1h", "n_24h", "n_postcodes_24h",
        F.col("amount_30d").cast("double").alias("amount_30d"),
        F.when(F.col("n_amounts") > 0, F.col("total") / F.col("n_amounts")).alias("mean_amount"),
        (F.col("second") - F.col("last_paid")).alias("since_last_s"),
        (F.col("first_use") == F.col("second")).alias("new_terminal"),
    )


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment of the combined ledger with what its card did before it."""
    return features_before_payment(reliable_checkpoint(combined_ledger(spark, folder)))


# The same over a table ``ledger`` in plain SQL (DuckDB dialect), for checking.
PAYMENT_FEATURES_SQL = """
SELECT l.row_key, l.card_id, l.transaction_ts, l.amount, l.status,
       count(e.row_key) FILTER (WHERE age <= 3600) AS n_1h,
       count(e.row_key) FILTER (WHERE age <= 86400) AS n_24h,
       count(DISTINCT e.postcode) FILTER (WHERE age <= 86400) AS n_postcodes_24h,
       coalesce(sum(e.amount) FILTER (WHERE age <= 30 * 86400), 0) AS amount_30d,
       avg(e.amount) AS mean_amount, min(age) AS since_last_s,
       coalesce(bool_and(e.pos_id <> l.pos_id), true) AS new_terminal
FROM ledger l LEFT JOIN (SELECT * FROM ledger) e ON e.card_id = l.card_id AND e.transaction_ts < l.transaction_ts,
     LATERAL (SELECT date_diff('second', e.transaction_ts, l.transaction_ts) AS age)
GROUP BY ALL
"""
