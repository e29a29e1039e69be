"""Screening as a Structured Streaming query.

Each micro-batch of messages is decoded once and screened by the same code
as a batch of payments, starting from the positions that earlier
micro-batches left.  So the verdicts equal the batch screening whatever the
split, provided that the batches arrive in ``seq`` order, and a card that
makes up most of a micro-batch is split over tasks like any other hot card.

A micro-batch writes its verdicts, its rejects and the cards it moved to new
folders and then notes them in the progress log, with those of all micro-batches
before it.  Small folders are merged as they pile up and the next note names the
merged ones, so a long-lived stream is read from few folders.  Only noted folders
are ever read, and a micro-batch that is already noted is not screened again, so a
stop at any point neither loses nor repeats a payment.  Restarting with the
same output and checkpoint folders continues with positions intact; with a
refreshed profile it picks up the new limits and scores and keeps the
positions that the stream has moved itself.

The ledger and the moved profile positions are derived from the verdicts by
readers (``ledger_view``, ``moved_profile_view``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.geo import MAX_SPEED_KM_S
from swipeguard.operators.dedup import latest_per_key
from swipeguard.operators.lookups import sized
from swipeguard.operators.rules import MIN_SCORE
from swipeguard.plans.ledger import build_ledger, history, ledger_union, verdicts_as_ledger_rows
from swipeguard.plans.refresh import last_genuine, move_positions
from swipeguard.plans.screening import VERDICT_COLUMNS, screen_payments
from swipeguard.plans.stored_ledger import SCREENED, StoredLedger, layers_to_merge
from swipeguard.session import STORED
from swipeguard.sources.messages import payments_in, read_message_stream, rejects_in, stream_message_table, with_decoded_fields
from swipeguard.sources.tables import Tables

PROGRESS = "progress"
VERDICTS = "verdicts"
REJECTS = "rejects"
POSITIONS = "positions"

# ``verdicts`` is the micro-batch's own folder; the logs name the folders of all
# verdicts and rejects so far, with their rows.
PROGRESS_SCHEMA = (
    "batch long, verdicts string, positions array<string>, verdict_log array<struct<path: string, n: long>>, "
    "reject_log array<struct<path: string, n: long>>"
)
VERDICT_SCHEMA = (
    "seq long, row_key string, card_id string, pos_id string, transaction_ts timestamp, member_id string, "
    "amount double, postcode string, status string, reason string"
)
REJECT_SCHEMA = "seq long, value string, error string"
POSITION_SCHEMA = "card_id string, postcode string, transaction_ts timestamp, batch long"

# Moved positions are merged into one folder when this many have piled up.
MERGE_POSITIONS_AFTER = 16


def read_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per finished micro-batch: its number and the folders it wrote."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(os.path.join(output_dir, PROGRESS))


def _note(spark: SparkSession, output_dir: str, rows: list[tuple]) -> None:
    notes = spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1)
    notes.write.mode("append").parquet(os.path.join(output_dir, PROGRESS))


def _read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def with_moved_positions(profile: DataFrame, positions: DataFrame) -> DataFrame:
    """What the rules need of each card, at the position that the stream left it."""
    moved = positions.select("card_id", F.struct("postcode", "transaction_ts").alias("_moved"))
    stored = F.struct("postcode", "transaction_ts")
    return (
        profile.select("card_id", "ucl", "score", stored.alias("_stored"))
        .join(moved, "card_id", "full_outer")
        .withColumn("_at", F.coalesce("_moved", "_stored"))
        .select("card_id", "ucl", "score", "_at.postcode", "_at.transaction_ts")
    )


def run_screening_stream(
    spark: SparkSession,
    source: str | DataFrame,
    profile: DataFrame,
    postcodes,
    output_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    min_score: int = MIN_SCORE,
    max_speed: float = MAX_SPEED_KM_S,
    available_now: bool = True,
    processing_time: str = "1 second",
    ledger: StoredLedger | None = None,
):
    """Start the screening query; wait for it when ``available_now``.

    ``source`` is a folder in which message files appear, or any streaming
    DataFrame of (seq, received_at, value).
    With ``available_now`` every message present is processed (in as many
    micro-batches as ``max_files_per_trigger`` makes) and the query stops;
    otherwise it runs on a ``processing_time`` trigger and is returned.
    Verdicts are also merged into ``ledger``, if one is given.
    """
    messages = source
    if isinstance(source, str):
        messages = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    postcodes = sized(postcodes)
    _note(spark, output_dir, [])
    last = read_progress(spark, output_dir).orderBy(F.desc("batch")).first()
    done = last.asDict() if last else {"batch": -1, "positions": [], "verdict_log": [], "reject_log": []}

    def screen(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= done["batch"]:
            return
        session = batch.sparkSession

        def written(name: str, rows: DataFrame) -> str:
            path = os.path.join(output_dir, name, f"batch-{batch_id}-{uuid.uuid4().hex[:12]}")
            rows.write.options(**STORED).parquet(path)
            return path

        def grown(log: list, name: str, new: str, schema: str) -> list[tuple[str, int]]:
            """The log with the new folder, small ones merged."""
            n = _read_folders(session, [new], schema).count()
            folders = [tuple(f) for f in log] + [(new, n)] * (n > 0)
            small = layers_to_merge([rows for _, rows in folders])
            if len(small) < 2:
                return folders
            merged = written(name, _read_folders(session, [folders[k][0] for k in small], schema))
            rest = [folder for k, folder in enumerate(folders) if k not in small]
            return [*rest, (merged, sum(folders[k][1] for k in small))]

        decoded = with_decoded_fields(batch).persist()
        rejects = written(REJECTS, rejects_in(decoded))
        earlier = _read_folders(session, done["positions"], POSITION_SCHEMA)
        now = with_moved_positions(profile, latest_per_key(earlier, ["card_id"], "batch"))
        judged = screen_payments(
            payments_in(decoded), now, postcodes, min_score=min_score, max_speed=max_speed, with_inputs=False
        )
        verdicts = written(VERDICTS, judged.select(*VERDICT_COLUMNS))
        decoded.unpersist()
        if ledger is not None:
            # Before the batch is noted: screened again after a stop, it changes nothing.
            ledger.store(_read_folders(session, [verdicts], VERDICT_SCHEMA), SCREENED)

        moved = last_genuine(_read_folders(session, [verdicts], VERDICT_SCHEMA)).withColumn("batch", F.lit(batch_id).cast("long"))
        kept = done["positions"]
        if len(kept) >= MERGE_POSITIONS_AFTER:
            moved, kept = latest_per_key(earlier.unionByName(moved), ["card_id"], "batch"), []
        done.update(
            positions=[*kept, written(POSITIONS, moved)],
            verdict_log=grown(done["verdict_log"], VERDICTS, verdicts, VERDICT_SCHEMA),
            reject_log=grown(done["reject_log"], REJECTS, rejects, REJECT_SCHEMA),
        )
        _note(session, output_dir, [(batch_id, verdicts, done["positions"], done["verdict_log"], done["reject_log"])])
        done["batch"] = batch_id

    writer = messages.writeStream.foreachBatch(screen).option("checkpointLocation", checkpoint_dir)
    if not available_now:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _logged(spark: SparkSession, output_dir: str, log: str, schema: str) -> DataFrame:
    last = read_progress(spark, output_dir).agg(F.max_by(log, "batch")).first()[0]
    return _read_folders(spark, [folder["path"] for folder in last or []], schema)


def read_verdict_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """The verdicts of all finished micro-batches of a screening stream."""
    return _logged(spark, output_dir, "verdict_log", VERDICT_SCHEMA)


def read_reject_log(spark: SparkSession, output_dir: str) -> DataFrame:
    return _logged(spark, output_dir, "reject_log", REJECT_SCHEMA)


def ledger_view(spark: SparkSession, folder: str, verdicts: DataFrame) -> DataFrame:
    """The ledger as readers see it: history plus streamed verdicts, latest wins."""
    return ledger_union(build_ledger(history(Tables(spark, folder))), verdicts_as_ledger_rows(verdicts))


def moved_profile_view(profile: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The profile with positions moved by streamed genuine payments."""
    return move_positions(profile, verdicts)


# -- jobs over a folder of tables ------------------------------------------------

def screen_folder_as_stream(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Run the screening stream over the message table of ``folder``.

    Writes the starting profile and postcode snapshots, runs the stream to
    the end of the available messages, publishes ``pos_verdicts``,
    ``pos_rejects``, ``card_transactions`` (ledger with streamed payments)
    and ``look_up_table`` (positions moved) as views, and returns the
    verdicts with the output folder of the run.
    """
    from swipeguard.plans.geography import postcode_table_load
    from swipeguard.plans.profile import profile_upsert
    from swipeguard.session import new_run_dir

    root = new_run_dir(spark, "stream_screening")
    profile = profile_upsert(spark, folder, target_root=root)
    postcodes = postcode_table_load(spark, folder, target_root=root)
    out = os.path.join(root, "out")
    run_screening_stream(
        spark, stream_message_table(spark, folder), profile, postcodes, out, os.path.join(root, "checkpoint")
    )
    verdicts = read_verdict_log(spark, out)
    verdicts.createOrReplaceTempView("pos_verdicts")
    read_reject_log(spark, out).createOrReplaceTempView("pos_rejects")
    ledger_view(spark, folder, verdicts).createOrReplaceTempView("card_transactions")
    moved_profile_view(profile, verdicts).createOrReplaceTempView("look_up_table")
    return verdicts, out


def stream_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the message table of ``folder`` as a stream; the verdicts."""
    return screen_folder_as_stream(spark, folder)[0]


def refresh_between_runs(
    spark: SparkSession, folder: str, profile: DataFrame, verdicts: DataFrame, root: str
) -> DataFrame:
    """A refreshed profile snapshot for the next run of a stopped stream.

    Limits, scores and member details are rebuilt from the ledger that now
    holds the streamed verdicts, with member tables read afresh.  The
    positions in it matter only for cards the stream has never moved: a
    card the stream moved keeps its position from the stream's own state
    when the query restarts from its checkpoint.
    """
    from swipeguard.plans.profile import profile_inputs
    from swipeguard.plans.refresh import refresh_profiles
    from swipeguard.sources.snapshots import write_snapshot

    members, scores = profile_inputs(Tables(spark, folder))
    ledger = ledger_view(spark, folder, verdicts)
    moved = move_positions(profile, verdicts)
    path = write_snapshot(refresh_profiles(ledger, moved, members, scores), root, "look_up_table")
    return spark.read.parquet(path)


def message_source_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the message table as a stream and land it unchanged (seq, received_at, value)."""
    from swipeguard.session import new_run_dir

    root = new_run_dir(spark, "message_source")
    stream = stream_message_table(spark, folder)
    q = (
        stream.writeStream.format("parquet")
        .option("path", os.path.join(root, "out"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(os.path.join(root, "out"))
