"""From landed text files to named tables and card profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from swipeguard.plans.geography import write_postcodes
from swipeguard.plans.ledger import build_ledger, column_ddl
from swipeguard.plans.profile import card_profile_from_ledger
from swipeguard.session import checkpoint_root, use_utc
from swipeguard.sources.history import HISTORY_TEXT_FIELDS, scan_history
from swipeguard.sources.landed import read_landed, read_landed_in_order
from swipeguard.sources.members import CARD_MEMBER_COLUMNS, scan_card_members, scan_member_scores
from swipeguard.sources.postcodes import POSTCODE_COLUMNS
from swipeguard.sources.snapshots import point_table, write_snapshot


def load_landed_files(spark: SparkSession, landing: str, target_root: str | None = None) -> DataFrame:
    """Load the files in ``landing`` and build the card profiles from them.

    Reads ``card_history`` (with a header line), ``card_members``,
    ``member_scores`` and ``postcode_geo``.  Ledger, members, scores, postcodes
    and profiles are written as snapshots under ``target_root`` and published
    as catalog tables; another run points the same names to its own snapshots.
    A line whose fields are shifted by a stray comma has no valid time and
    stays out of the ledger.
    """
    use_utc(spark)
    root = target_root or checkpoint_root(spark)

    def publish(name: str, path: str) -> DataFrame:
        written = spark.read.parquet(path)
        point_table(spark, name, path, column_ddl(written))
        return written

    def load(name: str, rows: DataFrame) -> DataFrame:
        return publish(name, write_snapshot(rows, root, name))

    def file(name: str) -> str:
        return os.path.join(landing, name)

    history = scan_history(read_landed_in_order(spark, file("card_history"), HISTORY_TEXT_FIELDS, header=True))
    ledger = load("card_transactions", build_ledger(history))
    members = load("card_member", scan_card_members(read_landed(spark, file("card_members"), CARD_MEMBER_COLUMNS)))
    scores = load("member_score", scan_member_scores(read_landed(spark, file("member_scores"), ["member_id", "score"])))
    publish("postcodes", write_postcodes(read_landed_in_order(spark, file("postcode_geo"), POSTCODE_COLUMNS), root))
    return load("look_up_table", card_profile_from_ledger(ledger, members, scores))
