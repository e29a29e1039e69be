"""Point-of-sale messages: one JSON object per message.

Fields are card_id, member_id, amount, postcode, pos_id and transaction_dt.
Producers write numbers bare or quoted and add keys of their own, so every
field is read as text (a bare number as its digits) and typed afterwards.
A message that cannot become a payment is classified by the first reason it
fails, and goes to the rejects output instead of stopping the stream.

``seq`` is the arrival order (larger is later), needed because a shuffle
does not keep the order in which a topic delivered messages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swipeguard.functions.text import parse_day_first, parse_decimal
from swipeguard.sources.tables import POS_MESSAGES

# Decoding classes, in the order they are tested.
NOT_OBJECT = "not_object"
NO_CARD = "no_card"
NO_TERMINAL = "no_terminal"
BAD_AMOUNT = "bad_amount"
BAD_TIME = "bad_time"
OK = "ok"

MESSAGE_FIELDS = T.StructType(
    [
        T.StructField("card_id", T.StringType(), True),
        T.StructField("member_id", T.StringType(), True),
        T.StructField("amount", T.StringType(), True),
        T.StructField("postcode", T.StringType(), True),
        T.StructField("pos_id", T.StringType(), True),
        T.StructField("transaction_dt", T.StringType(), True),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

PAYMENT_COLUMNS = ["seq", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_ts"]


#: Text in single quotes is not JSON; what can't be parsed is kept apart.
_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_unreadable"}
_PARSED_FIELDS = T.StructType([*MESSAGE_FIELDS.fields, T.StructField("_unreadable", T.StringType())])


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def with_decoded_fields(messages: DataFrame) -> DataFrame:
    """Messages with the decoded payment fields and ``error_class`` added.

    Each message is parsed once.  The decoded values are packed into one
    struct and unpacked through ``inline``: a filter on ``error_class``
    placed after this cannot be pushed beneath the generator, so the
    optimizer does not copy the JSON parse into the filter once per field.
    """
    parsed = messages.select(
        "*",
        # Text after the object would make this list longer or unreadable.
        F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1, F.lit(False)).alias("_alone"),
        F.json_object_keys(F.col("value")).isNotNull().alias("_is_object"),
        F.from_json(F.col("value"), _PARSED_FIELDS, _STRICT_JSON).alias("_m"),
    )
    amount = parse_decimal(F.col("_m.amount"))
    ts = parse_day_first(F.col("_m.transaction_dt"))
    error_class = (
        F.when(~F.col("_is_object") | ~F.col("_alone") | F.col("_m._unreadable").isNotNull(), F.lit(NOT_OBJECT))
        .when(~_present(F.col("_m.card_id")), F.lit(NO_CARD))
        .when(~_present(F.col("_m.pos_id")), F.lit(NO_TERMINAL))
        .when(amount.isNull(), F.lit(BAD_AMOUNT))
        .when(ts.isNull(), F.lit(BAD_TIME))
        .otherwise(F.lit(OK))
    )
    decoded = F.struct(
        F.col("_m.card_id").alias("_card_id"),
        F.col("_m.member_id").alias("_member_id"),
        amount.alias("_amount"),
        F.col("_m.postcode").alias("_postcode"),
        F.col("_m.pos_id").alias("_pos_id"),
        ts.alias("_ts"),
        error_class.alias("error_class"),
    )
    return parsed.select(*messages.columns, F.inline(F.array(decoded)))


def decode_payments(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed payments from the messages that decode; one row per message.

    ``keep`` names extra message columns to carry along (e.g. received_at).
    """
    return payments_in(with_decoded_fields(messages), keep)


def payments_in(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The payments among messages with decoded fields."""
    extra = [c for c in (keep or []) if c not in PAYMENT_COLUMNS]
    return decoded.where(F.col("error_class") == F.lit(OK)).select(
        F.col("seq"),
        F.col("_card_id").alias("card_id"),
        F.col("_member_id").alias("member_id"),
        F.col("_amount").alias("amount"),
        F.col("_postcode").alias("postcode"),
        F.col("_pos_id").alias("pos_id"),
        F.col("_ts").alias("transaction_ts"),
        *extra,
    )


_ERROR_TEXT = {
    NOT_OBJECT: "not a JSON object",
    NO_CARD: "card_id missing or empty",
    NO_TERMINAL: "pos_id missing or empty",
    BAD_AMOUNT: "amount missing, non-numeric or not finite",
    BAD_TIME: "transaction_dt missing or not dd-MM-yyyy HH:mm:ss",
}


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, unchanged, with a short reason."""
    return rejects_in(with_decoded_fields(messages))


def rejects_in(decoded: DataFrame, *more: str) -> DataFrame:
    """The rejects among messages with decoded fields, and the named columns."""
    reason = F.create_map(*[x for k, v in _ERROR_TEXT.items() for x in (F.lit(k), F.lit(v))])
    return decoded.where(F.col("error_class") != F.lit(OK)).select(
        *(more or ["seq"]), "value", reason[F.col("error_class")].alias("error")
    )


def read_message_stream(
    spark: SparkSession,
    folder: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages dropped as Parquet files (seq, received_at, value) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A table of ``folder`` as a stream, whether it is one file or a directory
    of part files (the pattern matches just the table's own path)."""
    return spark.readStream.schema(schema).parquet(os.path.join(folder, f"{{{name}}}.parquet"))


def stream_message_table(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, POS_MESSAGES, MESSAGE_SCHEMA)


def read_kafka_records(
    spark: SparkSession,
    brokers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a Kafka topic as a stream of (topic_partition, topic_offset,
    appended_at, value).  Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("value"),
    )
