"""Text files as the upstream systems land them.

One line is one row and every comma separates two fields: there are no quotes
or escapes, so quote characters and spaces belong to the text.  The null marker
is null, an empty field is empty text, fields beyond the expected ones are
dropped and missing ones are null.  A table may be one file or a folder of
files, each with its own header line if the table has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swipeguard.functions.text import null_marker_to_null


def read_landed(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """The rows of headerless files, all fields as text."""
    return spark.read.text(path, lineSep="\n").select(*_fields(fields))


def read_landed_in_order(spark: SparkSession, path: str, fields: list[str], header: bool = False) -> DataFrame:
    """``read_landed`` with ``line_no``, which grows with file name and position.

    Lines keep their order within a file split, so a line's number is the
    number of lines in earlier splits plus its place in its own.  Only one row
    for each split is sorted; the lines are joined to their split's offset.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    placed = lines.join(offsets, ["_file", "_block"])
    if header:
        placed = placed.where((F.col("_block") > 0) | (F.col("_id") > F.col("_first")))
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return placed.select(line_no.alias("line_no"), *_fields(fields))


def _fields(names: list[str]) -> list:
    parts = F.split("value", ",", -1)
    return [null_marker_to_null(F.get(parts, F.lit(i))).alias(name) for i, name in enumerate(names)]
