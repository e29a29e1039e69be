"""The postcode file: coordinates and names per postcode.

A postcode can appear on several lines; later lines correct earlier ones.  A
line is usable when lat and lon (trimmed of spaces) read as finite decimals
within [-90, 90] and [-180, 180].  Unusable lines are skipped individually,
so one bad line neither disables the dimension nor hides an earlier good line
for its postcode.  The dimension is small (one row per postcode) and bounded
by the number of postcodes, so joins broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.text import null_marker_to_null, parse_decimal

POSTCODE_COLUMNS = ["postcode", "lat", "lon", "city", "state_name", "post_id"]


def typed_postcode_lines(raw: DataFrame) -> DataFrame:
    """Every line with parsed coordinates and a ``valid`` flag."""
    lat = parse_decimal(null_marker_to_null("lat"))
    lon = parse_decimal(null_marker_to_null("lon"))
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("postcode"),
        lat.alias("lat"),
        lon.alias("lon"),
        null_marker_to_null("city").alias("city"),
        null_marker_to_null("state_name").alias("state_name"),
        null_marker_to_null("post_id").alias("post_id"),
    ).withColumn(
        "valid",
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0),
    )


def load_postcodes(raw: DataFrame) -> DataFrame:
    """One row per postcode with a usable line; the last usable line wins."""
    lines = typed_postcode_lines(raw).where("valid")
    latest = lines.groupBy("postcode").agg(
        F.max_by(
            F.struct(*[c for c in POSTCODE_COLUMNS if c != "postcode"], "line_no"),
            "line_no",
        ).alias("w")
    )
    return latest.select("postcode", *[F.col(f"w.{c}").alias(c) for c in POSTCODE_COLUMNS[1:]])


def count_unusable_lines(raw: DataFrame) -> DataFrame:
    """How many lines were skipped for unusable coordinates."""
    return typed_postcode_lines(raw).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_skipped"),
    )
