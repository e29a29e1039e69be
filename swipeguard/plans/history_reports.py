"""Reports over the history export and the ledger built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.text import null_marker_to_null, parse_decimal, parse_transaction_time
from swipeguard.operators.ranking import genuine_filter, is_genuine
from swipeguard.plans.ledger import HISTORY_AND_LEDGER_CTES, PARSED_HISTORY_SQL, build_ledger, history
from swipeguard.sources.history import FRAUD, HISTORY_TEXT_FIELDS, is_missing_text
from swipeguard.sources.members import scan_card_members
from swipeguard.sources.tables import Tables

UNKNOWN_COUNTRY = "unknown"


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return build_ledger(history(Tables(spark, folder)))


def _labelled(ledger: DataFrame) -> DataFrame:
    """Rows labelled exactly GENUINE or FRAUD."""
    return ledger.where(F.col("status").isin("GENUINE", FRAUD))


def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per card: ledger rows, genuine and fraud counts, genuine spend, first and last payment time."""
    ledger = _ledger(spark, folder)
    return ledger.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_genuine(), 1)).alias("n_genuine"),
        F.count(F.when(F.col("status") == F.lit(FRAUD), 1)).alias("n_fraud"),
        F.coalesce(F.sum(F.when(is_genuine(), F.col("amount"))), F.lit(0.0)).alias("genuine_amount"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
    )


def fraud_rate_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled history payments marked fraud at each postcode."""
    rows = _labelled(_ledger(spark, folder)).where(F.col("postcode").isNotNull())
    return rows.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == F.lit(FRAUD), 1)).alias("n_fraud"),
    ).withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))


def fraud_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled history payments and fraud counts per UTC hour of day."""
    rows = _labelled(_ledger(spark, folder))
    return rows.groupBy(F.hour("transaction_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == F.lit(FRAUD), 1)).alias("n_fraud"),
    )


def spend_by_member_country(spark: SparkSession, folder: str) -> DataFrame:
    """Genuine spend and cards per holder country (lowest listed country)."""
    tables = Tables(spark, folder)
    genuine = genuine_filter(build_ledger(history(tables)))
    country = scan_card_members(tables.card_members).groupBy("card_id").agg(
        F.min("country").alias("_country")
    )
    return (
        genuine.join(country, "card_id", "left")
        .withColumn("country", F.coalesce(F.col("_country"), F.lit(UNKNOWN_COUNTRY)))
        .groupBy("country")
        .agg(
            F.count_distinct("card_id").alias("n_cards"),
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("amount").alias("amount"),
        )
    )


def genuine_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per card statistics over all genuine history amounts (count, mean, population deviation, min, max)."""
    genuine = genuine_filter(_ledger(spark, folder))
    return genuine.groupBy("card_id").agg(
        F.count("amount").alias("n"),
        F.avg("amount").alias("mean"),
        F.stddev_pop("amount").alias("std_pop"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def duplicate_transaction_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger keys written by two or more lines, and how many versions."""
    lines = history(Tables(spark, folder)).where(
        F.col("card_id").isNotNull() & F.col("pos_id").isNotNull() & F.col("transaction_ts").isNotNull()
    )
    key = ["card_id", "pos_id", "transaction_ts"]
    versions = lines.groupBy(*key, "member_id", "amount", "postcode", "status").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"), F.max("line_no").alias("_last")
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("_n").cast("bigint").alias("n_lines"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_line"),
            F.max("_last").alias("last_line"),
        )
        .where(F.col("n_lines") >= 2)
    )


def history_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export column: lines, missing values and unusable values.

    One pass over the export computes every count; the wide row is then
    turned into one row per column.
    """
    raw = Tables(spark, folder).card_history
    valid = {
        "amount": parse_decimal(null_marker_to_null("amount")).isNotNull(),
        "transaction_dt": parse_transaction_time(null_marker_to_null("transaction_dt")).isNotNull(),
        "status": F.col("status").isin("GENUINE", FRAUD),
    }
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for c in HISTORY_TEXT_FIELDS:
        missing = is_missing_text(c)
        aggs.append(F.count(F.when(missing, 1)).alias(f"{c}__missing"))
        if c in valid:
            aggs.append(F.count(F.when(~missing & ~valid[c], 1)).alias(f"{c}__invalid"))
    wide = raw.agg(*aggs)
    stack = ", ".join(
        f"'{c}', n_lines, {c}__missing, {c + '__invalid' if c in valid else '0L'}"
        for c in HISTORY_TEXT_FIELDS
    )
    return wide.selectExpr(
        f"stack({len(HISTORY_TEXT_FIELDS)}, {stack}) AS (column_name, n_lines, n_missing, n_invalid)"
    )


def amount_percentiles(genuine: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per card: exact count and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per card, so a
    card with any number of payments is summarised map-side before the
    shuffle; each result is one of the card's amounts, within a rank error
    of about n / accuracy.
    """
    rows = genuine.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "card_id", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per card, approximate median, 90th and 99th percentile of genuine history amounts from a quantile sketch."""
    return amount_percentiles(genuine_filter(_ledger(spark, folder)))


# -- the same reports in plain SQL (DuckDB dialect), for checking -------------

CARD_ACTIVITY_SUMMARY_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES}
SELECT card_id, count(*) AS n_rows,
       count(*) FILTER (WHERE status = 'GENUINE') AS n_genuine,
       count(*) FILTER (WHERE status = 'FRAUD') AS n_fraud,
       COALESCE(sum(amount) FILTER (WHERE status = 'GENUINE'), 0) AS genuine_amount,
       min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts
FROM ledger GROUP BY card_id
"""

FRAUD_RATE_BY_POSTCODE_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES}
SELECT postcode, count(*) AS n, count(*) FILTER (WHERE status = 'FRAUD') AS n_fraud,
       count(*) FILTER (WHERE status = 'FRAUD') / count(*) AS fraud_rate
FROM ledger WHERE postcode IS NOT NULL AND status IN ('GENUINE', 'FRAUD') GROUP BY postcode
"""

FRAUD_BY_HOUR_OF_DAY_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES}
SELECT CAST(hour(transaction_ts) AS INTEGER) AS hour, count(*) AS n,
       count(*) FILTER (WHERE status = 'FRAUD') AS n_fraud
FROM ledger WHERE status IN ('GENUINE', 'FRAUD') GROUP BY 1
"""

GENUINE_AMOUNT_STATS_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES}
SELECT card_id, count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS std_pop,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM ledger WHERE status = 'GENUINE' GROUP BY card_id
"""

DUPLICATE_TRANSACTION_KEYS_SQL = f"""
WITH history AS ({PARSED_HISTORY_SQL})
SELECT card_id, pos_id, transaction_ts, count(*) AS n_lines,
       count(DISTINCT (member_id, amount, postcode, status)) AS n_versions,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM history
WHERE card_id IS NOT NULL AND pos_id IS NOT NULL AND transaction_ts IS NOT NULL
GROUP BY card_id, pos_id, transaction_ts HAVING count(*) >= 2
"""

SPEND_BY_MEMBER_COUNTRY_SQL = f"""
WITH {HISTORY_AND_LEDGER_CTES},
country AS (SELECT card_id, min(country) AS country FROM card_members GROUP BY card_id)
SELECT COALESCE(c.country, 'unknown') AS country, count(DISTINCT l.card_id) AS n_cards,
       count(*) AS n_payments, sum(l.amount) AS amount
FROM ledger l LEFT JOIN country c USING (card_id)
WHERE l.status = 'GENUINE' GROUP BY 1
"""

HISTORY_QUALITY_REPORT_SQL = f"""
WITH history AS ({PARSED_HISTORY_SQL}),
raw AS (SELECT h.line_no, c.card_id, c.member_id, c.amount, c.postcode, c.pos_id, c.transaction_dt, c.status,
               h.amount AS amount_v, h.transaction_ts AS ts_v
        FROM card_history c JOIN history h USING (line_no)),
flags AS (
  SELECT *,
    (card_id IS NULL OR card_id = '' OR card_id = '\\N') AS m_card_id,
    (member_id IS NULL OR member_id = '' OR member_id = '\\N') AS m_member_id,
    (amount IS NULL OR amount = '' OR amount = '\\N') AS m_amount,
    (postcode IS NULL OR postcode = '' OR postcode = '\\N') AS m_postcode,
    (pos_id IS NULL OR pos_id = '' OR pos_id = '\\N') AS m_pos_id,
    (transaction_dt IS NULL OR transaction_dt = '' OR transaction_dt = '\\N') AS m_transaction_dt,
    (status IS NULL OR status = '' OR status = '\\N') AS m_status
  FROM raw
)
SELECT 'card_id' AS column_name, count(*) AS n_lines, count(*) FILTER (WHERE m_card_id) AS n_missing, 0 AS n_invalid FROM flags
UNION ALL SELECT 'member_id', count(*), count(*) FILTER (WHERE m_member_id), 0 FROM flags
UNION ALL SELECT 'amount', count(*), count(*) FILTER (WHERE m_amount),
                 count(*) FILTER (WHERE NOT m_amount AND amount_v IS NULL) FROM flags
UNION ALL SELECT 'postcode', count(*), count(*) FILTER (WHERE m_postcode), 0 FROM flags
UNION ALL SELECT 'pos_id', count(*), count(*) FILTER (WHERE m_pos_id), 0 FROM flags
UNION ALL SELECT 'transaction_dt', count(*), count(*) FILTER (WHERE m_transaction_dt),
                 count(*) FILTER (WHERE NOT m_transaction_dt AND ts_v IS NULL) FROM flags
UNION ALL SELECT 'status', count(*), count(*) FILTER (WHERE m_status),
                 count(*) FILTER (WHERE NOT m_status AND status NOT IN ('GENUINE', 'FRAUD')) FROM flags
"""
