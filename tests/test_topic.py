"""The topic ledger does not depend on how its records were split or read."""

from datetime import datetime, timedelta

from swipeguard.streaming.topic import RECORD_ORDER, RECORD_SCHEMA, compact_topic, land_records, topic_ledger_ingest
from tests.tables import POSTCODE_ROWS, message, write_tables

T0 = datetime(2024, 1, 21, 10, 0, 0)
COLUMNS = ["card_id", "postcode", "amount", "status", "topic_partition", "topic_offset"]


def test_payments_are_judged_in_the_order_the_topic_took_them(spark, tmp_path):
    """Records and cards are made up.  Card C travels A to C within a minute;
    the earlier payment lies in the partition that is read last."""
    def record(no, partition, offset, second, value):
        return (no, partition, offset, T0 + timedelta(seconds=second), None, value)

    early = record(9, 5, 0, 1, message("C", 50, "A0001", "21-01-2024 12:00:00"))
    late = record(1, 0, 3, 2, message("C", 50, "C0001", "21-01-2024 12:01:00"))
    # Same key as a history line, and written twice: the record taken last stays.
    first_write = record(2, 0, 7, 5, message("C", 60, "A0001", "21-01-2024 13:00:00"))
    last_write = record(3, 1, 0, 5, message("C", 70, "A0001", "21-01-2024 13:00:00"))
    bad = [record(4, 1, 2, 6, None), record(5, 1, 4, 7, "not json")]
    folder = write_tables(
        spark, str(tmp_path), postcode_geo=POSTCODE_ROWS,
        card_history=[
            (10**9, "C", "M1", "5", "A0001", "9001", "21-01-2024 13:00:00", "FRAUD"),
            (10**9 + 1, "D", "M2", "6", "B0001", "9001", "21-01-2024 13:00:00", "GENUINE"),
        ],
        lookup_snapshot=[
            ("C", "2019-01-01", "2024-01-20 10:00:00", "M1", "2015-01-01", "X", "x", 100.0, "A0001", 500)
        ],
    )
    source, landed, progress = (str(tmp_path / d) for d in ("source", "landed", "progress"))
    # Two runs: the second one goes on where the first stopped.
    for k, part in enumerate([[late, last_write, *bad], [early, first_write]]):
        spark.createDataFrame(part, RECORD_SCHEMA).write.parquet(f"{source}/part-{k}")
        records = land_records(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{source}/*"), landed, progress)
    ledger = compact_topic(spark, folder, records, RECORD_ORDER, str(tmp_path / "out"))
    assert sorted(tuple(r[c] for c in COLUMNS) for r in ledger.collect()) == [
        ("C", "A0001", 50.0, "GENUINE", 5, 0),
        ("C", "A0001", 70.0, "GENUINE", 1, 0),
        ("C", "C0001", 50.0, "FRAUD", 0, 3),
        ("D", "B0001", 6.0, "GENUINE", None, None),
    ]
    rejects = {(r["topic_partition"], r["topic_offset"]) for r in spark.table("topic_rejects").collect()}
    assert rejects == {(1, 2), (1, 4)}
    assert str(spark.table("look_up_table").first()["transaction_ts"]) == "2024-01-21 13:00:00"


def test_every_record_reaches_ledger_or_rejects(spark, sf_odd):
    ledger = topic_ledger_ingest(spark, sf_odd)
    assert ledger.select("row_key").distinct().count() == ledger.count()
    records = spark.read.parquet(f"{sf_odd}/topic_records.parquet")
    n_rejects = spark.table("topic_rejects").count()
    kept = ledger.where("topic_offset IS NOT NULL")
    assert 0 < n_rejects < records.count()
    assert kept.join(records, ["topic_partition", "topic_offset"], "left_semi").count() == kept.count()
    assert kept.count() <= records.count() - n_rejects
