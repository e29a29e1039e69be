"""Member data: which member holds which card, and members' credit scores.

Both tables come from the member database.  ``import_jdbc_table`` copies a
table whole in parallel partitions and replaces the previous snapshot; the
scans type the copies.  Text is never trimmed or case-folded: ids keep their
leading zeros and exact spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swipeguard.functions.text import null_marker_to_null
from swipeguard.sources.snapshots import publish_table, write_snapshot

CARD_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType(), True),
        T.StructField("member_id", T.StringType(), True),
        T.StructField("member_joining_dt", T.StringType(), True),
        T.StructField("card_purchase_dt", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)
CARD_MEMBER_COLUMNS = [f.name for f in CARD_MEMBER_SCHEMA.fields]

MEMBER_SCORE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.StringType(), True),
        T.StructField("score", T.StringType(), True),
    ]
)


def scan_card_members(raw: DataFrame) -> DataFrame:
    """card_members with the null marker as null; every row kept."""
    return raw.select(*[null_marker_to_null(c).alias(c) for c in CARD_MEMBER_COLUMNS])


def scan_member_scores(raw: DataFrame) -> DataFrame:
    """member_scores typed: ``score`` is an integer or null.

    A text score column (as a delimited export has it) is trimmed and read as
    an integer; the null marker and non-numeric text become null.  No row is
    added or dropped.
    """
    score_type = raw.schema["score"].dataType
    if isinstance(score_type, T.StringType):
        score = F.trim(null_marker_to_null("score")).try_cast("int")
    else:
        score = F.col("score").cast("int")
    return raw.select(
        null_marker_to_null("member_id").alias("member_id"),
        score.alias("score"),
    ).withColumn("has_score", F.col("score").isNotNull())


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a relational table in parallel partitions.

    Either a numeric ``partition_column`` with bounds (rows outside the
    bounds, and nulls, still land in the edge partitions) or a list of
    ``predicates`` that together cover every row exactly once.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound,
            upperBound=upper_bound, numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def import_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    target_root: str,
    name: str,
    **read_options,
) -> DataFrame:
    """Copy a whole table into a fresh Parquet snapshot and publish it.

    Each import writes a new folder, so a reader of the previous snapshot is
    never disturbed; the named table is then pointed at the new one.
    """
    df = read_jdbc_table(spark, url, table, **read_options)
    path = write_snapshot(df, target_root, name)
    return publish_table(spark, name, path)


def text_suffix_predicates(column: str, n_digits: int = 10) -> list[str]:
    """Predicates splitting a table by the last character of a text id.

    ``column`` is the column expression as the database must see it
    (quoted where the database folds case, cast to a character type where
    text is stored as a large object).  One predicate per decimal digit plus one for
    every other value (null, empty or a non-digit ending), so each row is
    read exactly once.
    """
    last = f"CASE WHEN LENGTH({column}) > 0 THEN SUBSTR({column}, LENGTH({column}), 1) ELSE '' END"
    digits = [str(d) for d in range(n_digits)]
    preds = [f"{last} = '{d}'" for d in digits]
    listed = ", ".join(f"'{d}'" for d in digits)
    preds.append(f"{column} IS NULL OR {last} NOT IN ({listed})")
    return preds
