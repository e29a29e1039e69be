"""Live monitors over the message stream and the verdict stream.

Aggregations run in update mode: each micro-batch writes only the groups it
changed into a new folder of an update log (a replayed batch writes another
copy of the same rows), and readers take the latest row per key across the
log.  So
counts update as batches arrive, nothing is ever dropped for lateness, and a
batch never rewrites the whole result.  Session windows can merge, which
retires an already written session, so the session monitor writes its full
result per batch instead.

Card bursts and repeated messages have far more keys than fit in the memory of a
state store.  They keep no state there: each micro-batch logs what it adds, and
what earlier batches logged is read as a table.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from swipeguard.operators.dedup import latest_per_key
from swipeguard.operators.rules import outcome_of
from swipeguard.sources.messages import OK, stream_message_table, with_decoded_fields

BATCH_COLUMN = "_batch"
ATTEMPT_COLUMN = "_attempt"

# Burst rule: this many payments of one card within one window is an alert.
BURST_MIN_PAYMENTS = 5
BURST_WINDOW = "10 minutes"
BURST_SLIDE = "1 minute"
# Silence that ends a card's activity session.
SESSION_GAP = "30 minutes"


def decoded_payment_stream(messages: DataFrame) -> DataFrame:
    d = with_decoded_fields(messages).where(F.col("error_class") == F.lit(OK))
    return d.select(
        "seq", "received_at",
        F.col("_card_id").alias("card_id"),
        F.col("_amount").alias("amount"),
        F.col("_ts").alias("transaction_ts"),
    )


def run_update_log(df: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = True):
    """Run an aggregation in update mode, one log folder per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(_attempt_dir(out_dir, batch_id))

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def run_complete(df: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = True):
    """Run an aggregation in complete mode; each batch writes the whole result
    and then notes that it has finished."""

    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: _write_finished(batch, out_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def _run(writer, available_now: bool):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _attempt_dir(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={uuid.uuid4().hex}")


def _write_finished(rows: DataFrame, out_dir: str, batch_id: int) -> None:
    path = _attempt_dir(out_dir, batch_id)
    rows.write.parquet(path)
    note = rows.sparkSession.createDataFrame([(batch_id, path)], "batch long, path string")
    note.write.mode("append").parquet(_finished(out_dir))


def _finished(out_dir: str) -> str:
    return f"{out_dir}-finished"


def read_update_log(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The current result: the latest logged row for every key."""
    log = spark.read.parquet(out_dir).drop(ATTEMPT_COLUMN)
    latest = latest_per_key(log, keys, BATCH_COLUMN)
    return latest.drop(BATCH_COLUMN)


def read_complete_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current result: the whole result written by the last finished batch."""
    last = spark.read.parquet(_finished(out_dir)).agg(F.max_by("path", "batch")).first()[0]
    return spark.read.parquet(last)


def run_verdict_counts(
    spark: SparkSession, screened: str, out_dir: str, checkpoint_dir: str, *, available_now: bool = True
):
    """Count the verdicts of each micro-batch that the screening stream finishes.

    Follows the progress log in ``screened``.  Counts add up, so each run over
    new verdicts logs only its own and readers sum them."""
    from swipeguard.streaming import screening

    def count_new(notes: DataFrame, batch_id: int) -> None:
        folders = [r["verdicts"] for r in notes.select("verdicts").collect()]
        if folders:
            new = verdict_counts_per_minute(notes.sparkSession.read.schema(screening.VERDICT_SCHEMA).parquet(*folders))
            _write_finished(new, out_dir, batch_id)

    notes = spark.readStream.schema(screening.PROGRESS_SCHEMA).parquet(os.path.join(screened, screening.PROGRESS))
    return _run(notes.writeStream.foreachBatch(count_new).option("checkpointLocation", checkpoint_dir), available_now)


def read_verdict_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts so far: one finished attempt of every logged batch, summed."""
    return read_additions(spark, out_dir).groupBy("window_start", "outcome").agg(F.sum("n").alias("n"))


def read_additions(spark: SparkSession, out_dir: str) -> DataFrame:
    """What all batches added: one finished attempt of each."""
    attempts = spark.read.parquet(_finished(out_dir)).groupBy("batch").agg(F.min("path").alias("path")).collect()
    return spark.read.parquet(*[r["path"] for r in attempts])


def run_minute_counts(payments: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = True):
    """Log each micro-batch's payments per card and minute."""

    def count_new(batch: DataFrame, batch_id: int) -> None:
        _write_finished(card_minutes(batch), out_dir, batch_id)

    return _run(payments.writeStream.foreachBatch(count_new).option("checkpointLocation", checkpoint_dir), available_now)


def run_first_deliveries(messages: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = True):
    """Log the messages of each micro-batch whose text no earlier batch had."""

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = first_deliveries(batch)
        if batch_id > 0:
            notes = spark.read.parquet(_finished(out_dir)).where(F.col("batch") < batch_id)
            earlier = [r["path"] for r in notes.groupBy("batch").agg(F.min("path").alias("path")).collect()]
            new = new.join(spark.read.parquet(*earlier).select("digest"), "digest", "left_anti")
        _write_finished(new, out_dir, batch_id)

    return _run(messages.writeStream.foreachBatch(keep_new).option("checkpointLocation", checkpoint_dir), available_now)


# -- the monitors ----------------------------------------------------------------

def verdict_counts_per_minute(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy(
        F.window("transaction_ts", "1 minute").start.alias("window_start"),
        outcome_of("reason").alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("n"))


def card_minutes(payments: DataFrame) -> DataFrame:
    """Payments per card and minute; every burst window is made of whole minutes."""
    minute = F.window("transaction_ts", BURST_SLIDE).start
    return payments.groupBy("card_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )


def card_burst_alerts(minutes: DataFrame, min_payments: int = BURST_MIN_PAYMENTS) -> DataFrame:
    """Windows with at least ``min_payments`` of a card, from counts per minute."""
    w = F.window("minute", BURST_WINDOW, BURST_SLIDE)
    return (
        minutes.groupBy("card_id", w.alias("w"))
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
        .where(F.col("n") >= F.lit(min_payments))
        .select(
            "card_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "n", "amount",
        )
    )


def card_sessions(payments: DataFrame) -> DataFrame:
    """Sessions per card; a payment exactly one gap after the last continues.

    Spark's session window ends one gap after the last event, exclusive, so
    the gap is widened by one microsecond (times are whole seconds) and the
    reported end narrowed back.
    """
    gap = f"{SESSION_GAP} 1 microsecond"
    s = F.session_window("transaction_ts", gap)
    return payments.groupBy("card_id", s.alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    ).select(
        "card_id",
        F.col("s.start").alias("session_start"),
        (F.col("s.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "n", "amount",
    )


def volume_per_hour(messages: DataFrame) -> DataFrame:
    d = with_decoded_fields(messages)
    ok = F.col("error_class") == F.lit(OK)
    return d.groupBy(F.window("received_at", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(ok, 1)).alias("n_valid"),
        F.count(F.when(~ok, 1)).alias("n_rejected"),
    )


def daily_distinct_cards(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    return payments.groupBy(F.to_date("transaction_ts").alias("day")).agg(
        F.approx_count_distinct("card_id", rsd).alias("approx_cards"),
        F.count(F.lit(1)).alias("n_payments"),
    )


_DEDUP_OUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
_DEDUP_STATE = T.StructType([T.StructField("seen", T.BooleanType())])


def _first_delivery(retention_ms: int | None):
    def keep_first(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        # One batch at a time: the deliveries of one text may not fit in memory together.
        first = None
        for pdf in batches:
            if len(pdf) and (first is None or pdf["seq"].min() < first["seq"].iloc[0]):
                first = pdf.iloc[[pdf["seq"].argmin()]].copy()
        if state.exists:
            return
        state.update((True,))
        if retention_ms is not None:
            received_ms = int(pd.Timestamp(first["received_at"].iloc[0]).timestamp() * 1000)
            state.setTimeoutTimestamp(received_ms + retention_ms)
        yield first[["seq", "received_at", "value"]]

    return keep_first


def _text_digest() -> Column:
    """SHA-256 of the text; no bytes for a message without one."""
    return F.coalesce(F.unhex(F.sha2("value", 256)), F.lit(b""))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The delivery with the smallest seq of every distinct text, with its digest."""
    first = F.min_by(F.struct("seq", "received_at", "value"), "seq")
    return messages.groupBy(_text_digest().alias("digest")).agg(first.alias("first")).select("digest", "first.*")


def message_dedup(messages: DataFrame, retention: str | None = None, retention_ms: int | None = None) -> DataFrame:
    """The first delivery (smallest seq) of every distinct message text.

    Messages are grouped by the SHA-256 digest of their text, so the state
    holds no texts.  Without a retention every digest ever seen is
    remembered, which is exact.  With one (``retention``
    as a watermark delay and ``retention_ms`` the same in milliseconds) a
    text is forgotten that long after its first delivery, bounding the
    state when redeliveries are known to come within that time.
    For very many texts without a retention see ``run_first_deliveries``.
    """
    messages = messages.withColumn("digest", F.unhex(F.sha2("value", 256)))
    if retention is None:
        return messages.groupBy("digest").applyInPandasWithState(
            _first_delivery(None), _DEDUP_OUT, _DEDUP_STATE, "append", GroupStateTimeout.NoTimeout
        )
    watermarked = messages.withWatermark("received_at", retention)
    return watermarked.groupBy("digest").applyInPandasWithState(
        _first_delivery(retention_ms), _DEDUP_OUT, _DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


# -- jobs over a folder of tables ------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    from swipeguard.session import use_utc

    use_utc(spark)
    return stream_message_table(spark, folder)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    from swipeguard.session import new_run_dir

    root = new_run_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _update_job(spark: SparkSession, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    out, ck = _dirs(spark, name)
    run_update_log(df, out, ck)
    return read_update_log(spark, out, keys)


def stream_verdict_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute outcome counts, kept up to date from the screening stream's finished micro-batches."""
    from swipeguard.streaming.screening import screen_folder_as_stream

    _, screened = screen_folder_as_stream(spark, folder)
    out, ck = _dirs(spark, "verdict_counts")
    run_verdict_counts(spark, screened, out, ck)
    return read_verdict_counts(spark, out)


def stream_card_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with five or more payments in any ten-minute window, from the message stream."""
    out, ck = _dirs(spark, "burst_alerts")
    run_minute_counts(decoded_payment_stream(_messages(spark, folder)), out, ck)
    return card_burst_alerts(read_additions(spark, out))


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's activity sessions separated by thirty minutes of silence, from the message stream."""
    out, ck = _dirs(spark, "card_sessions")
    run_complete(card_sessions(decoded_payment_stream(_messages(spark, folder))), out, ck)
    return read_complete_log(spark, out)


def stream_volume_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Messages received per hour, valid and rejected, from the message stream."""
    return _update_job(spark, "volume_per_hour", volume_per_hour(_messages(spark, folder)), ["hour_start"])


def approx_daily_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active cards and exact payments per day, maintained from the message stream."""
    df = daily_distinct_cards(decoded_payment_stream(_messages(spark, folder)))
    return _update_job(spark, "daily_distinct_cards", df, ["day"])


def stream_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of every distinct message text, from the message stream."""
    out, ck = _dirs(spark, "message_dedup")
    run_first_deliveries(_messages(spark, folder), out, ck)
    return read_additions(spark, out).select("seq", "received_at", "value")
