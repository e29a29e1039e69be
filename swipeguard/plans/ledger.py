"""The transaction ledger: one row per (card, terminal, time).

History lines and screened payments share one keyed ledger.  A key written
twice keeps the later write: the higher history line, or the screened payment
(whose arrival number exceeds every history line), or the later arrival among
screened payments.  ``row_key`` spells the key as ``card~terminal~time`` with
the time written year-first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.text import (
    format_transaction_time,
    null_marker_to_null,
    parse_transaction_time,
    transaction_key_struct,
    transaction_key_text,
)
from swipeguard.operators.dedup import latest_per_key
from swipeguard.session import checkpoint_root
from swipeguard.sources.history import scan_history
from swipeguard.sources.snapshots import publish_table, write_snapshot
from swipeguard.sources.tables import Tables

LEDGER_COLUMNS = [
    "row_key", "card_id", "pos_id", "transaction_ts", "member_id", "amount",
    "postcode", "status", "seq",
]
KEY = ["card_id", "pos_id", "transaction_ts"]


def history(tables: Tables) -> DataFrame:
    """The history export, typed."""
    return scan_history(tables.card_history)


def has_full_key(df: DataFrame) -> "F.Column":
    return F.col("card_id").isNotNull() & F.col("pos_id").isNotNull() & F.col(
        "transaction_ts"
    ).isNotNull()


def transaction_keys(parsed_history: DataFrame) -> DataFrame:
    """Each line's ledger identity, as a struct and as tilde-joined text."""
    return parsed_history.select(
        "line_no",
        transaction_key_struct("card_id", "pos_id", "transaction_ts").alias("key_struct"),
        transaction_key_text("card_id", "pos_id", "transaction_ts").alias("row_key"),
    )


def latest_history_lines(parsed_history: DataFrame) -> DataFrame:
    """Per key among lines with a full key: the last line written, and how many."""
    keyed = parsed_history.where(has_full_key(parsed_history))
    out = latest_per_key(keyed, KEY, "line_no", count_as="n_lines")
    return out.select(
        "card_id", "pos_id", "transaction_ts", "line_no", "member_id", "amount",
        "postcode", "status", "n_lines",
    )


def build_ledger(parsed_history: DataFrame) -> DataFrame:
    """Ledger rows from typed history lines; lines lacking a key part are left out."""
    latest = latest_per_key(
        parsed_history.where(has_full_key(parsed_history)), KEY, "line_no"
    )
    return latest.select(
        transaction_key_text("card_id", "pos_id", "transaction_ts").alias("row_key"),
        "card_id", "pos_id", "transaction_ts", "member_id", "amount", "postcode",
        "status", F.col("line_no").alias("seq"),
    )


def quarantined_lines(parsed_history: DataFrame) -> DataFrame:
    """History lines with no usable card, terminal or time."""
    return parsed_history.where(~has_full_key(parsed_history))


def verdicts_as_ledger_rows(verdicts: DataFrame, *more: str) -> DataFrame:
    """Screened payments in ledger shape (the rule that hit is not stored)."""
    return verdicts.select(*LEDGER_COLUMNS, *more)


def ledger_union(ledger: DataFrame, verdict_rows: DataFrame) -> DataFrame:
    """History ledger plus screened payments, the latest write winning per key.

    A screened payment is written after all history, whatever its ``seq``:
    each source counts its own.  Further columns of ``verdict_rows`` are kept,
    null for history."""

    def write(rows: DataFrame, turn: int) -> DataFrame:
        return rows.withColumn("_write", F.struct(F.lit(turn).alias("turn"), "seq")).drop("seq")

    writes = write(ledger, 0).unionByName(write(verdict_rows, 1), allowMissingColumns=True)
    latest = latest_per_key(writes, ["row_key"], "_write").withColumn("seq", F.col("_write.seq"))
    return latest.select(*verdict_rows.columns)


# -- jobs over a folder of tables ------------------------------------------------

def history_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The history export with amount and time typed, unreadable values null."""
    return history(Tables(spark, folder))


def parse_transaction_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each history line's time as timestamp, epoch seconds and year-first text."""
    raw = Tables(spark, folder).card_history
    ts = parse_transaction_time(null_marker_to_null("transaction_dt"))
    return raw.select("line_no", "transaction_dt", ts.alias("transaction_ts")).select(
        "line_no", "transaction_dt", "transaction_ts",
        F.unix_seconds("transaction_ts").alias("epoch_s"),
        format_transaction_time("transaction_ts").alias("transaction_text"),
    )


def transaction_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each history line's ledger identity as a struct and as card~terminal~time text (null when a part is missing)."""
    return transaction_keys(history(Tables(spark, folder)))


def latest_per_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """History lines collapsed per (card, terminal, time) to the last line written, with the number of lines per key."""
    return latest_history_lines(history(Tables(spark, folder)))


def ledger_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger built from the history export (lazy, not written)."""
    return build_ledger(history(Tables(spark, folder)))


def ledger_bulk_load(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Load the history export into a new ledger snapshot and publish it.

    Writes the ledger (keyed by row_key) and the lines left out for lacking
    a key part as new snapshots, publishes ``card_transactions_stg`` (the
    typed export), ``card_transactions`` (the ledger) and
    ``card_transactions_quarantine``, and returns the written ledger.
    Rerunning writes an equal ledger.
    """
    root = target_root or checkpoint_root(spark)
    return publish_table(spark, "card_transactions", write_ledger(spark, folder, root))


def write_ledger(spark: SparkSession, folder: str, root: str) -> str:
    """Write the ledger and the quarantined lines as new snapshots; the ledger path."""
    parsed = history(Tables(spark, folder))
    parsed.createOrReplaceTempView("card_transactions_stg")
    ledger_path = write_snapshot(build_ledger(parsed), root, "card_transactions")
    quarantine_path = write_snapshot(quarantined_lines(parsed), root, "card_transactions_quarantine")
    publish_table(spark, "card_transactions_quarantine", quarantine_path)
    return ledger_path


# Qualified, since session views may have the same names.
RANKING_VIEW = """
CREATE VIEW IF NOT EXISTS {names}.last_ten_transactions AS
SELECT card_id, member_id, amount, transaction_ts, postcode,
       rank() OVER (PARTITION BY card_id ORDER BY transaction_ts DESC, amount DESC NULLS LAST) AS ranking
FROM {names}.card_transactions
WHERE status = 'GENUINE' AND transaction_ts IS NOT NULL
"""


# -- the same typing and ledger in plain SQL (DuckDB dialect), for checking ----

# History lines typed as ``scan_history`` types them, from the raw table.
PARSED_HISTORY_SQL = r"""
SELECT line_no,
       NULLIF(card_id, '\N') AS card_id,
       NULLIF(member_id, '\N') AS member_id,
       CASE WHEN regexp_full_match(trim(NULLIF(amount, '\N')),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(NULLIF(amount, '\N')) AS DOUBLE))
            THEN TRY_CAST(trim(NULLIF(amount, '\N')) AS DOUBLE) END AS amount,
       NULLIF(postcode, '\N') AS postcode,
       NULLIF(pos_id, '\N') AS pos_id,
       COALESCE(
         CASE WHEN regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END,
         CASE WHEN regexp_full_match(transaction_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(transaction_dt, '%Y-%m-%d %H:%M:%S') END
       ) AS transaction_ts,
       NULLIF(status, '\N') AS status
FROM card_history
"""

# The ledger over a ``history`` relation typed as above.
LEDGER_FROM_HISTORY_SQL = """
SELECT card_id || '~' || pos_id || '~' || strftime(transaction_ts, '%Y-%m-%d %H:%M:%S') AS row_key,
       card_id, pos_id, transaction_ts, member_id, amount, postcode, status, line_no AS seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id, pos_id, transaction_ts ORDER BY line_no DESC) AS rn
  FROM history
  WHERE card_id IS NOT NULL AND pos_id IS NOT NULL AND transaction_ts IS NOT NULL
)
WHERE rn = 1
"""

HISTORY_AND_LEDGER_CTES = f"history AS ({PARSED_HISTORY_SQL}), ledger AS ({LEDGER_FROM_HISTORY_SQL})"

HISTORY_SCAN_SQL = PARSED_HISTORY_SQL

LEDGER_BULK_LOAD_SQL = f"WITH {HISTORY_AND_LEDGER_CTES} SELECT * FROM ledger"

LATEST_PER_KEY_SQL = """
WITH history AS ({history})
SELECT card_id, pos_id, transaction_ts, line_no, member_id, amount, postcode, status, n_lines
FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY card_id, pos_id, transaction_ts) AS n_lines
  FROM history
  WHERE card_id IS NOT NULL AND pos_id IS NOT NULL AND transaction_ts IS NOT NULL
  WINDOW w AS (PARTITION BY card_id, pos_id, transaction_ts ORDER BY line_no DESC)
)
WHERE rn = 1
""".format(history=PARSED_HISTORY_SQL)


def member_landing_copy(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Replace the landing copy of the member table with a fresh extract.

    Every run lands a new folder and repoints ``card_member_landing`` to it.
    """
    from swipeguard.sources.snapshots import replace_snapshot

    root = target_root or checkpoint_root(spark)
    return replace_snapshot(spark, Tables(spark, folder).card_members, root, "card_member_landing")


def published_tables(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Declare the ledger and profile snapshots as SQL tables, plus the ranking view.

    Writes both snapshots, declares ``card_transactions`` and
    ``look_up_table`` as catalog tables over them (a repeated call points
    the same names to the new snapshots) and returns the lasting view
    ``last_ten_transactions``: every genuine ledger row with its recency rank.
    The view is defined once and shows whatever the table holds.
    """
    from swipeguard.plans.profile import PROFILE_COLUMNS, starting_profile
    from swipeguard.sources.snapshots import point_table

    root = target_root or checkpoint_root(spark)
    ledger_path = write_ledger(spark, folder, root)
    ledger = spark.read.parquet(ledger_path)
    profile_path = write_snapshot(starting_profile(spark, folder, ledger).select(*PROFILE_COLUMNS), root, "profile")
    point_table(spark, "card_transactions", ledger_path, column_ddl(ledger))
    point_table(spark, "look_up_table", profile_path, column_ddl(spark.read.parquet(profile_path)))
    names = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}"
    spark.sql(RANKING_VIEW.format(names=names))
    return spark.table(f"{names}.last_ten_transactions")


def column_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)

PARSE_TRANSACTION_TIME_SQL = f"""
WITH history AS ({PARSED_HISTORY_SQL})
SELECT c.line_no, c.transaction_dt, h.transaction_ts,
       CAST(epoch(h.transaction_ts) AS BIGINT) AS epoch_s,
       strftime(h.transaction_ts, '%Y-%m-%d %H:%M:%S') AS transaction_text
FROM card_history c JOIN history h USING (line_no)
"""
