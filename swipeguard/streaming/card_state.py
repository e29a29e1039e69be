"""Screening for small, frequent micro-batches, with each card's state kept by Spark.

The state holds what the rules need of a card: its limit, its score and its last
trusted position.  It is filled from the profile table once, in the first
micro-batch.  From then on a micro-batch reads its own messages, the postcodes and
the state of the cards it names, whatever the size of the profile table.

``streaming.screening`` is the choice for large micro-batches: it splits a busy
card over tasks and takes up a refreshed profile at a restart.  Here one task
judges all payments that a card has in a micro-batch, so bound the micro-batch
(``max_files_per_trigger``), and start with a new checkpoint to take up new limits.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from swipeguard.functions.geo import MAX_SPEED_KM_S
from swipeguard.functions.text import transaction_key_text
from swipeguard.operators.fold import start_position, travel_step
from swipeguard.operators.lookups import geocode, sized
from swipeguard.operators.rules import MIN_SCORE, REASON_SCORE, REASON_SPEED, REASON_UCL, status_of
from swipeguard.plans.screening import VERDICT_COLUMNS, profile_positions
from swipeguard.sources.messages import decode_payments

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CARD = "ucl double, score int, has boolean, postcode string, ts_s bigint, lat double, lon double"
JUDGED = (
    "seq long, card_id string, pos_id string, ts_s long, member_id string, amount double, postcode string, reason string"
)
#: A card without a profile row: no limit, no score, no position.
UNKNOWN_CARD = (0.0, 0, False, None, None, None, None)


class CardScreen(StatefulProcessor):
    """Judges a card's payments in arrival order and keeps its position."""

    def __init__(self, min_score: int, max_speed: float):
        self._min_score, self._max_speed = min_score, max_speed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._card = handle.getValueState("card", CARD)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self._card.update(tuple(initialState)[1:])

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        ucl, score, *at = self._card.get() if self._card.exists() else UNKNOWN_CARD
        position = start_position(*at)
        for p in sorted(rows, key=lambda row: row["seq"]):
            reason = None
            if score < self._min_score:
                reason = REASON_SCORE
            elif p["amount"] > ucl:
                reason = REASON_UCL
            else:
                _, genuine, position = travel_step(
                    position, p["postcode"], p["ts_s"], p["lat"], p["lon"], self._max_speed
                )
                if not genuine:
                    reason = REASON_SPEED
            yield Row(
                seq=p["seq"], card_id=key[0], pos_id=p["pos_id"], ts_s=p["ts_s"], member_id=p["member_id"],
                amount=p["amount"], postcode=p["postcode"], reason=reason,
            )
        self._card.update((ucl, score, *position))

    def close(self) -> None:
        pass


def judged_by_card(
    messages: DataFrame, profile: DataFrame, postcodes, *, min_score: int = MIN_SCORE, max_speed: float = MAX_SPEED_KM_S
) -> DataFrame:
    """Verdicts of a message stream, as the batch screen gives them."""
    postcodes = sized(postcodes)
    cards = profile_positions(profile, postcodes).select(
        "card_id",
        F.coalesce("p_ucl", F.lit(0.0)).alias("ucl"),
        F.coalesce("p_score", F.lit(0)).cast("int").alias("score"),
        F.lit(True).alias("has"),
        F.col("p_postcode").alias("postcode"),
        F.unix_seconds("p_ts").alias("ts_s"),
        F.col("p_lat").alias("lat"),
        F.col("p_lon").alias("lon"),
    )
    payments = geocode(decode_payments(messages), postcodes).withColumn("ts_s", F.unix_seconds("transaction_ts"))
    judged = payments.drop("transaction_ts").groupBy("card_id").transformWithState(
        CardScreen(min_score, max_speed), JUDGED, "Append", "None", initialState=cards.groupBy("card_id")
    )
    return (
        judged.withColumn("transaction_ts", F.timestamp_seconds("ts_s"))
        .withColumn("row_key", transaction_key_text("card_id", "pos_id", "transaction_ts"))
        .withColumn("status", status_of("reason"))
        .select(*VERDICT_COLUMNS)
    )


def start_card_screening(
    spark: SparkSession,
    messages: DataFrame,
    profile: DataFrame,
    postcodes,
    output_dir: str,
    checkpoint_dir: str,
    *,
    processing_time: str | None = "1 second",
    min_score: int = MIN_SCORE,
    max_speed: float = MAX_SPEED_KM_S,
) -> StreamingQuery:
    """Start the query, which appends its verdicts to Parquet files in ``output_dir``.

    Started again with the same folders it goes on where it stopped; every
    verdict is written once.  Without ``processing_time`` it screens what is
    there and stops.  The session's state store is set to the one that keyed
    state needs.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    verdicts = judged_by_card(messages, profile, postcodes, min_score=min_score, max_speed=max_speed)
    return (
        verdicts.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
