from __future__ import annotations

from swipeguard.session import range_partitions, reliable_checkpoint, shuffle_for, use_utc

SCAN = "spark.sql.files.maxPartitionBytes"
SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_tasks_read_a_bounded_part(spark):
    other = spark.newSession()
    other.conf.set(SCAN, "128m")
    other.conf.set(SHUFFLE, "1m")
    use_utc(other)
    assert int(other.conf.get(SCAN)) == 16 << 20
    assert other.conf.get(SHUFFLE) == "1m"
    assert int(other.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 200


def test_checkpoints_are_tables_of_columns(spark):
    stored = reliable_checkpoint(spark.range(5).selectExpr("id", "cast(id AS string) AS text"))
    assert sorted(map(tuple, stored.collect())) == [(i, str(i)) for i in range(5)]
    assert stored.inputFiles() and all(f.endswith(".parquet") for f in stored.inputFiles())


def test_shuffles_grow_with_the_tables(spark):
    other = spark.newSession()
    use_utc(other)
    before = int(other.conf.get(PARTITIONS))
    shuffle_for(other, 1)
    assert int(other.conf.get(PARTITIONS)) == before
    assert range_partitions(other) == int(other.conf.get("spark.sql.shuffle.partitions"))
    shuffle_for(other, before)
    use_utc(other)
    assert int(other.conf.get(PARTITIONS)) == range_partitions(other) == 5 * before
