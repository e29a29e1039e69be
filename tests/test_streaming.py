import os

import pytest
from pyspark.sql import functions as F

from swipeguard.plans import profile, screening
from swipeguard.sources.postcodes import load_postcodes
from swipeguard.sources.tables import Tables
from swipeguard.streaming.monitors import stream_volume_per_hour
from swipeguard.streaming.screening import (
    message_source_copy,
    read_progress,
    read_reject_log,
    read_verdict_log,
    run_screening_stream,
    stream_screening,
)


def _drop_in_order(spark, folder, drop_dir, parts, start, stop):
    """Write seq ranges start..stop-1 of the messages as one file each, in order."""
    messages = Tables(spark, folder).pos_messages
    lo, hi = messages.agg(F.min("seq"), F.max("seq")).first()
    bounds = [lo + (hi - lo + 1) * k // parts for k in range(parts + 1)]
    for k in range(start, stop):
        part = messages.where((F.col("seq") >= F.lit(bounds[k])) & (F.col("seq") < F.lit(bounds[k + 1])))
        part.coalesce(1).write.parquet(os.path.join(drop_dir, f"part-{k:03d}"))


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_stream_equals_batch_across_splits_and_a_restart(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    prof = spark.read.parquet(_write(profile.starting_profile(spark, folder), tmp_path / "profile"))
    postcodes = load_postcodes(Tables(spark, folder).postcode_geo)
    drop, out, ck = (str(tmp_path / d) for d in ("drop", "out", "ck"))
    # Each part is a folder; the source reads them through a glob of folders.
    source = os.path.join(drop, "*")
    _drop_in_order(spark, folder, drop, 5, 0, 2)
    run_screening_stream(spark, source, prof, postcodes, out, ck, max_files_per_trigger=1)
    _drop_in_order(spark, folder, drop, 5, 2, 5)
    run_screening_stream(spark, source, prof, postcodes, out, ck, max_files_per_trigger=1)

    last = read_progress(spark, out).orderBy(F.desc("batch")).first()
    assert last["batch"] == 4 and len(last["verdict_log"]) < 5
    streamed = read_verdict_log(spark, out)
    batch = screening.batch_screening(spark, folder)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # Every message is either a verdict or a reject, exactly once.
    rejects = read_reject_log(spark, out)
    total = Tables(spark, folder).pos_messages.count()
    assert streamed.count() + rejects.count() == total
    assert streamed.select("seq").intersect(rejects.select("seq")).count() == 0


def _write(df, path):
    df.write.parquet(str(path))
    return str(path)


def test_table_of_many_files_streams_like_one_file(spark, sf_small, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(sf_small):
        if name != "pos_messages.parquet":
            (folder / name).symlink_to(os.path.join(sf_small, name))
    Tables(spark, sf_small).pos_messages.repartition(5).write.parquet(str(folder / "pos_messages.parquet"))
    for job in (stream_screening, message_source_copy, stream_volume_per_hour):
        one, many = job(spark, sf_small), job(spark, str(folder))
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).count() == 0
