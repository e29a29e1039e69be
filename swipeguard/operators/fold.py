"""The per-card screening recurrence.

Whether a payment breaks the travel rule depends on the card's last trusted
position, and only a genuine payment moves that position, so a verdict
depends on the verdicts of the card's earlier payments.  No window function
expresses that, so it is a fold over each card's payments in arrival order.
Most cards never break the rule, though, and a window can tell which do: if no
payment is too fast from the one before it, all are genuine.  Only the payments
of the other cards are folded in Python.

Only the payments that pass the score and limit rules reach the fold (the
others are FRAUD whatever the position and never move it), and all other
values are computed as columns in the JVM beforehand: the payment's
coordinates, its time in epoch seconds and the starting position.  The fold
itself runs in ``mapInPandas`` over partitions hash-partitioned by card and
sorted by (card, chunk, seq).  It keeps O(1) state per card and streams
Arrow batches, so a card with millions of payments never has to fit in
memory.

Hot cards (a shared corporate card can carry a large share of all traffic)
are split into ``chunk`` ranges of arrival order, of about as many payments
each, and folded in parallel.  A
chunk's incoming position is first guessed, then corrected: after each pass
the position each chunk hands on is recomputed, and only chunks whose
incoming position changed are folded again.  The first chunk's position is
known, so every pass fixes at least one more chunk; in practice the folds of
two different starting positions meet within a few payments, and two or
three passes settle all chunks.  The fixed point is exactly the sequential
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from swipeguard.functions.geo import MAX_SPEED_KM_S, great_circle_km, great_circle_km_scalar, speed_km_s
from swipeguard.operators.ordered import SEGMENT, segment
from swipeguard.session import checkpoint_root

# Fold input columns.  The payment: card, chunk, arrival number, epoch
# seconds, postcode and coordinates.  The incoming position of its chunk:
# whether there is one, and its postcode, epoch seconds and coordinates.
PAYMENT_FIELDS = ["card_id", "chunk", "seq", "ts_s", "postcode", "lat", "lon"]
POSITION_FIELDS = ["i_has", "i_postcode", "i_ts_s", "i_lat", "i_lon"]

# Default number of payments above which a card is split into chunks.
CHUNK_ROWS = 1_000_000

_INF = float("inf")


def _text(v):
    return v if isinstance(v, str) else None


def _num(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def travel_step(position, pc, ts_s, lat, lon, max_speed: float):
    """Judge one payment against a position; returns (speed, genuine, position).

    ``position`` is (has, postcode, epoch seconds, lat, lon) or None.  The
    speed is 0 with no position or no position time, an unknown or null
    postcode on either side, or the same postcode text; otherwise distance
    over absolute elapsed whole seconds (+infinity for a positive distance
    in 0 s).  A genuine payment becomes the new position, even with an
    unknown or null postcode and even when it is earlier in time.
    """
    speed = 0.0
    if position is not None:
        has, s_pc, s_ts, s_lat, s_lon = position
        if (
            has and s_ts is not None and pc is not None and s_pc is not None and pc != s_pc
            and lat is not None and lon is not None and s_lat is not None and s_lon is not None
        ):
            d = great_circle_km_scalar(s_lat, s_lon, lat, lon)
            elapsed = abs(int(ts_s) - int(s_ts))
            if elapsed == 0:
                speed = _INF if d > 0 else 0.0
            else:
                speed = d / elapsed
    genuine = not (speed > max_speed)
    if genuine:
        position = (True, pc, int(ts_s), lat, lon)
    return speed, genuine, position


def start_position(has, pc, ts_s, lat, lon):
    """A position tuple from (possibly missing) column values."""
    t = _num(ts_s)
    return (bool(has), _text(pc), None if t is None else int(t), _num(lat), _num(lon))


def _fold_batches(batches: Iterator[pd.DataFrame], max_speed: float) -> Iterator[pd.DataFrame]:
    current = None
    position = None
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        card = pdf["card_id"].tolist()
        chunk = pdf["chunk"].tolist()
        ts = pdf["ts_s"].tolist()
        pcs = [_text(v) for v in pdf["postcode"].tolist()]
        lats = [_num(v) for v in pdf["lat"].tolist()]
        lons = [_num(v) for v in pdf["lon"].tolist()]
        i_has = pdf["i_has"].tolist()
        i_pc = pdf["i_postcode"].tolist()
        i_ts = pdf["i_ts_s"].tolist()
        i_lat = pdf["i_lat"].tolist()
        i_lon = pdf["i_lon"].tolist()
        genuine = [True] * n
        speeds = [0.0] * n
        for i in range(n):
            key = (card[i], chunk[i])
            if key != current:
                current = key
                position = start_position(i_has[i], i_pc[i], i_ts[i], i_lat[i], i_lon[i])
            speeds[i], genuine[i], position = travel_step(
                position, pcs[i], ts[i], lats[i], lons[i], max_speed
            )
        out = pdf.copy()
        out["genuine"] = genuine
        out["speed"] = speeds
        yield out


def _pair_speed(at: Column) -> Column:
    """The speed that a payment implies from position ``at``, as ``travel_step`` has it."""
    known = at["has"] & at["ts_s"].isNotNull() & at["postcode"].isNotNull() & F.col("postcode").isNotNull()
    distance = great_circle_km(at["lat"], at["lon"], F.col("lat"), F.col("lon"))
    speed = speed_km_s(distance, F.abs(F.col("ts_s") - at["ts_s"]), F.col("postcode") == at["postcode"])
    return F.when(known, speed).otherwise(F.lit(0.0))


def fold_in_order(rows: DataFrame, max_speed: float = MAX_SPEED_KM_S) -> DataFrame:
    """Run the recurrence over rows carrying PAYMENT_FIELDS and POSITION_FIELDS.

    Every (card_id, chunk) starts from the position on its rows.  Other
    columns pass through.  Adds ``genuine`` and ``speed``.

    As long as every payment is genuine, each is judged from the one before
    it.  So a chunk in which no two neighbours break the rule is settled by a
    window, and only chunks with a break are folded in Python.
    """
    chunk = Window.partitionBy("card_id", "chunk")
    payment = _position_struct(F.lit(True), F.col("postcode"), F.col("ts_s"), F.col("lat"), F.col("lon"))
    start = _position_struct(*map(F.col, POSITION_FIELDS))
    judged = (
        rows.withColumn("_at", F.coalesce(F.lag(payment).over(chunk.orderBy("seq")), start))
        .withColumn("speed", _pair_speed(F.col("_at")))
        .withColumn("_breaks", F.max(F.col("speed") > F.lit(max_speed)).over(chunk))
    )
    schema = T.StructType(
        rows.schema.fields
        + [T.StructField("genuine", T.BooleanType(), False),
           T.StructField("speed", T.DoubleType(), False)]
    )
    settled = judged.where(~F.col("_breaks")).select(*rows.columns, F.lit(True).alias("genuine"), "speed")
    ordered = (
        judged.where("_breaks").select(*rows.columns)
        .repartition("card_id", "chunk").sortWithinPartitions("card_id", "chunk", "seq")
    )
    return settled.unionByName(ordered.mapInPandas(lambda it: _fold_batches(it, max_speed), schema))


def _position_struct(has, pc, ts_s, lat, lon):
    return F.struct(
        has.alias("has"), pc.alias("postcode"), ts_s.alias("ts_s"), lat.alias("lat"), lon.alias("lon")
    )


def _with_position(rows: DataFrame, inits: DataFrame) -> DataFrame:
    """Attach each chunk's incoming position from ``inits`` (card, chunk, init)."""
    joined = rows.join(inits, ["card_id", "chunk"])
    return joined.select(
        *rows.columns,
        F.col("init.has").alias("i_has"),
        F.col("init.postcode").alias("i_postcode"),
        F.col("init.ts_s").alias("i_ts_s"),
        F.col("init.lat").alias("i_lat"),
        F.col("init.lon").alias("i_lon"),
    )


def _incoming(chunks: DataFrame, outs: DataFrame) -> DataFrame:
    """Each chunk's incoming position: the last genuine payment of an earlier
    chunk, else the card's starting position."""
    before = Window.partitionBy("card_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    c = chunks.join(outs, ["card_id", "chunk"], "left")
    return c.select(
        "card_id", "chunk",
        F.coalesce(F.last("out", ignorenulls=True).over(before), F.col("start")).alias("init"),
    )


def fold_cards(
    rows: DataFrame,
    *,
    max_speed: float = MAX_SPEED_KM_S,
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Screen rows in per-card arrival order; hot cards split into chunks.

    ``rows`` carries PAYMENT_FIELDS except ``chunk``, and POSITION_FIELDS
    holding the card's starting position.  It is read several times, so pass
    rows that are stored, not a long plan.  Returns the rows with
    ``genuine`` and ``speed`` (position columns dropped).
    """
    if chunk_rows is None or rows.count() <= chunk_rows:
        # No card can exceed the chunk size.
        return fold_in_order(rows.withColumn("chunk", F.lit(0).cast("long")), max_speed).drop(
            "chunk", *POSITION_FIELDS
        )
    checkpoint_root(rows.sparkSession)
    # At most (rows / chunk_rows) cards qualify, so the table is small by
    # construction and can be broadcast.
    hot = (
        rows.groupBy("card_id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(chunk_rows)).checkpoint()
    )
    plain = rows.join(F.broadcast(hot.select("card_id")), "card_id", "left_anti")
    plain_out = fold_in_order(plain.withColumn("chunk", F.lit(0).cast("long")), max_speed).drop(
        "chunk", *POSITION_FIELDS
    )
    n_hot = hot.agg(F.sum("_n")).first()[0]
    if not n_hot:
        return plain_out

    start = _position_struct(
        F.col("i_has"), F.col("i_postcode"), F.col("i_ts_s"), F.col("i_lat"), F.col("i_lon")
    )
    hot_rows = rows.join(F.broadcast(hot.select("card_id")), "card_id", "left_semi").select(
        *[c for c in rows.columns if c not in POSITION_FIELDS], start.alias("start")
    )
    # Equal shares of the hot rows, whatever bursts their order has.
    hot_rows = segment(hot_rows, "card_id", [F.col("seq")], math.ceil(n_hot / chunk_rows)).withColumn(
        "chunk", F.col(SEGMENT).cast("long")
    ).drop(SEGMENT)

    # Chunks of each hot card, their starting position, and a first guess of
    # what each chunk hands on: its last payment, as if it were genuine.
    last_payment = F.max_by(
        _position_struct(F.lit(True), F.col("postcode"), F.col("ts_s"), F.col("lat"), F.col("lon")),
        F.col("seq"),
    )
    chunks = hot_rows.groupBy("card_id", "chunk").agg(
        F.first("start").alias("start"), last_payment.alias("guess")
    ).checkpoint()
    inits = _incoming(chunks.select("card_id", "chunk", "start"),
                      chunks.select("card_id", "chunk", F.col("guess").alias("out"))).checkpoint()

    payments = hot_rows.drop("start")
    result = fold_in_order(_with_position(payments, inits), max_speed).checkpoint()
    while True:
        outs = result.where("genuine").groupBy("card_id", "chunk").agg(
            F.max_by(
                _position_struct(F.lit(True), F.col("postcode"), F.col("ts_s"), F.col("lat"), F.col("lon")),
                F.col("seq"),
            ).alias("out")
        )
        fresh = _incoming(chunks.select("card_id", "chunk", "start"), outs)
        changed = (
            fresh.join(inits.withColumnRenamed("init", "used"), ["card_id", "chunk"])
            .where(~F.col("init").eqNullSafe(F.col("used")))
            .select("card_id", "chunk", "init")
            .checkpoint()
        )
        if changed.isEmpty():
            break
        redo = fold_in_order(_with_position(payments.join(changed.select("card_id", "chunk"),
                                                          ["card_id", "chunk"], "left_semi"),
                                            changed), max_speed)
        kept = result.join(changed.select("card_id", "chunk"), ["card_id", "chunk"], "left_anti")
        result = kept.unionByName(redo).checkpoint()
        inits = (
            inits.join(changed.select("card_id", "chunk"), ["card_id", "chunk"], "left_anti")
            .unionByName(changed)
            .checkpoint()
        )

    hot_out = result.drop("chunk", *POSITION_FIELDS)
    plain_cols = plain_out.columns
    return plain_out.unionByName(hot_out.select(*plain_cols))
