"""Postcode dimension, distances and travel speeds over the history ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.geo import MAX_SPEED_KM_S, great_circle_km, speed_km_s
from swipeguard.operators.lookups import geocode, sized
from swipeguard.operators.ordered import CONTEXT, ascending, segment, segment_window, with_lookback
from swipeguard.operators.ranking import genuine_filter
from swipeguard.operators.rules import too_fast
from swipeguard.plans.ledger import HISTORY_AND_LEDGER_CTES, build_ledger, history
from swipeguard.session import checkpoint_root
from swipeguard.sources.messages import decode_payments
from swipeguard.sources.postcodes import count_unusable_lines, load_postcodes, typed_postcode_lines
from swipeguard.sources.snapshots import publish_table, write_snapshot
from swipeguard.sources.tables import Tables

# Number of routes the route report keeps.
TOP_ROUTES = 100


def postcode_table_load(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Build the postcode dimension, write it as a snapshot and publish it.

    Lines with unusable coordinates are skipped one by one; their count is
    kept in the published ``postcode_load_counts`` view.
    """
    root = target_root or checkpoint_root(spark)
    return publish_table(spark, "postcodes", write_postcodes(Tables(spark, folder).postcode_geo, root))


def write_postcodes(raw: DataFrame, root: str) -> str:
    """Write the postcode dimension as a snapshot; its path."""
    count_unusable_lines(raw).createOrReplaceTempView("postcode_load_counts")
    return write_snapshot(load_postcodes(raw), root, "postcodes")


def postcode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes on two or more lines: usable lines, distinct coordinates, winner."""
    lines = typed_postcode_lines(Tables(spark, folder).postcode_geo)
    return (
        lines.groupBy("postcode")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
            F.count_distinct(F.when(F.col("valid"), F.struct("lat", "lon"))).alias("n_coords"),
            F.max(F.when(F.col("valid"), F.col("line_no"))).alias("winning_line"),
        )
        .where(F.col("n_lines") >= 2)
    )


def geocode_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row's postcode resolved to coordinates (null if unknown)."""
    tables = Tables(spark, folder)
    ledger = build_ledger(history(tables)).select("row_key", "postcode")
    return geocode(ledger, load_postcodes(tables.postcode_geo), "postcode")


def consecutive_genuine_moves(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Each genuine row paired with the card's previous genuine row.

    Order per card is (transaction_ts, row_key).  Adds distance, elapsed
    whole seconds and speed with the screening's rules for missing inputs.
    """
    postcodes = sized(postcodes)
    g = genuine_filter(ledger).where(F.col("transaction_ts").isNotNull()).select(
        "row_key", "card_id", "postcode", "transaction_ts"
    )
    order = ["transaction_ts", "row_key"]
    rows = with_lookback(segment(g, "card_id", ascending(order)), "card_id", order, 1)
    w = segment_window("card_id", ascending(order))
    paired = rows.select(
        "row_key", "card_id", "postcode", "transaction_ts", CONTEXT,
        F.lag("postcode").over(w).alias("prev_postcode"),
        F.lag("transaction_ts").over(w).alias("prev_ts"),
        F.lag("row_key").over(w).alias("_prev_key"),
    ).where(~F.col(CONTEXT) & F.col("_prev_key").isNotNull()).drop(CONTEXT)
    located = geocode(geocode(paired, postcodes, "postcode"), postcodes, "prev_postcode", prefix="prev_")
    distance = great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    elapsed = F.abs(F.unix_seconds("transaction_ts") - F.unix_seconds("prev_ts"))
    same = F.col("postcode") == F.col("prev_postcode")
    return located.select(
        "row_key", "card_id", "prev_postcode", "postcode", "transaction_ts",
        distance.alias("distance_km"),
        elapsed.alias("elapsed_s"),
    ).withColumn("speed", speed_km_s(F.col("distance_km"), F.col("elapsed_s"), F.coalesce(same, F.lit(False))))


def _moves(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return consecutive_genuine_moves(build_ledger(history(tables)), load_postcodes(tables.postcode_geo))


def great_circle_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between each genuine ledger payment's postcode and the card's previous genuine payment's postcode."""
    return _moves(spark, folder).select("row_key", "card_id", "prev_postcode", "postcode", "distance_km")


def travel_speeds(spark: SparkSession, folder: str, max_speed: float = MAX_SPEED_KM_S) -> DataFrame:
    """Implied speed between each genuine ledger payment and the card's previous one, with the screening's rules for missing inputs."""
    return _moves(spark, folder).select(
        "row_key", "card_id", "elapsed_s", "speed", too_fast("speed", max_speed).alias("too_fast")
    )


def max_speed_per_card(spark: SparkSession, folder: str, max_speed: float = MAX_SPEED_KM_S) -> DataFrame:
    """Per card, the fastest implied travel between consecutive genuine payments and how many pairs break the speed rule."""
    return _moves(spark, folder).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.max("speed").alias("max_speed"),
        F.count(F.when(too_fast("speed", max_speed), 1)).alias("n_too_fast"),
    )


def top_postcode_routes(spark: SparkSession, folder: str, k: int = TOP_ROUTES) -> DataFrame:
    """The k most frequent moves between different postcodes."""
    moves = _moves(spark, folder).where(
        F.col("prev_postcode").isNotNull() & F.col("postcode").isNotNull()
        & (F.col("prev_postcode") != F.col("postcode"))
    )
    routes = moves.groupBy(
        F.col("prev_postcode").alias("from_postcode"), F.col("postcode").alias("to_postcode")
    ).agg(F.count(F.lit(1)).alias("n"), F.first("distance_km", ignorenulls=True).alias("distance_km"))
    return routes.orderBy(F.desc("n"), "from_postcode", "to_postcode").limit(k)


def unknown_postcode_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes used by ledger rows or payments but absent from the dimension."""
    tables = Tables(spark, folder)
    known = load_postcodes(tables.postcode_geo).select("postcode")
    hist = build_ledger(history(tables)).where(F.col("postcode").isNotNull()).groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_history")
    )
    stream = decode_payments(tables.pos_messages).where(F.col("postcode").isNotNull()).groupBy(
        "postcode"
    ).agg(F.count(F.lit(1)).alias("n_stream"))
    used = hist.join(stream, "postcode", "full_outer")
    return used.join(known, "postcode", "left_anti").select(
        "postcode",
        F.coalesce(F.col("n_history"), F.lit(0)).cast("bigint").alias("n_history"),
        F.coalesce(F.col("n_stream"), F.lit(0)).cast("bigint").alias("n_stream"),
    )


# -- the same loads in plain SQL (DuckDB dialect), for checking ---------------

_TYPED_POSTCODE_LINES_SQL = r"""
SELECT line_no, postcode, lat, lon, city, state_name, post_id,
       lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS valid
FROM (
  SELECT line_no, postcode,
         CASE WHEN regexp_full_match(trim(NULLIF(lat, '\N')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(NULLIF(lat, '\N')) AS DOUBLE))
              THEN TRY_CAST(trim(NULLIF(lat, '\N')) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(NULLIF(lon, '\N')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(NULLIF(lon, '\N')) AS DOUBLE))
              THEN TRY_CAST(trim(NULLIF(lon, '\N')) AS DOUBLE) END AS lon,
         NULLIF(city, '\N') AS city, NULLIF(state_name, '\N') AS state_name, NULLIF(post_id, '\N') AS post_id
  FROM postcode_geo
)
"""

POSTCODE_TABLE_LOAD_SQL = f"""
SELECT postcode, lat, lon, city, state_name, post_id FROM (
  SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY line_no DESC) AS rn
  FROM ({_TYPED_POSTCODE_LINES_SQL}) WHERE valid
) WHERE rn = 1
"""

POSTCODE_CONFLICTS_SQL = f"""
SELECT postcode, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
       count(DISTINCT CASE WHEN valid THEN (lat, lon) END) AS n_coords,
       max(CASE WHEN valid THEN line_no END) AS winning_line
FROM ({_TYPED_POSTCODE_LINES_SQL}) GROUP BY postcode HAVING count(*) >= 2
"""

_MOVES_SQL = f"""
{HISTORY_AND_LEDGER_CTES},
postcodes AS ({POSTCODE_TABLE_LOAD_SQL}),
pairs AS (
  SELECT row_key, card_id, postcode, transaction_ts,
         lag(postcode) OVER w AS prev_postcode, lag(row_key) OVER w AS prev_key,
         lag(transaction_ts) OVER w AS prev_ts
  FROM ledger WHERE status = 'GENUINE' AND transaction_ts IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY transaction_ts, row_key)
),
located AS (
  SELECT p.*, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
         sin(radians(a.lat)) * sin(radians(b.lat))
           + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)) AS c
  FROM pairs p
  LEFT JOIN postcodes a ON a.postcode = p.prev_postcode
  LEFT JOIN postcodes b ON b.postcode = p.postcode
  WHERE p.prev_key IS NOT NULL
),
moves AS (
  SELECT row_key, card_id, prev_postcode, postcode,
         CASE WHEN c IS NULL THEN NULL
              WHEN lat1 = lat2 AND lon1 = lon2 THEN 0.0
              ELSE degrees(acos(greatest(-1.0, least(1.0, c)))) * 60 * 1.1515 * 1.609344 END AS distance_km,
         CAST(abs(epoch(transaction_ts) - epoch(prev_ts)) AS BIGINT) AS elapsed_s
  FROM located
),
speeds AS (
  SELECT *,
         CASE WHEN postcode = prev_postcode OR distance_km IS NULL THEN 0.0
              WHEN elapsed_s = 0 THEN CASE WHEN distance_km > 0 THEN 'Infinity'::DOUBLE ELSE 0.0 END
              ELSE distance_km / elapsed_s END AS speed
  FROM moves
)
"""

GREAT_CIRCLE_KM_SQL = f"WITH {_MOVES_SQL} SELECT row_key, card_id, prev_postcode, postcode, distance_km FROM speeds"

TRAVEL_SPEED_SQL = f"""
WITH {_MOVES_SQL}
SELECT row_key, card_id, elapsed_s, speed, speed > 0.25 AS too_fast FROM speeds
"""

MAX_SPEED_PER_CARD_SQL = f"""
WITH {_MOVES_SQL}
SELECT card_id, count(*) AS n_pairs, max(speed) AS max_speed, count(*) FILTER (WHERE speed > 0.25) AS n_too_fast
FROM speeds GROUP BY card_id
"""

TOP_POSTCODE_ROUTES_SQL = f"""
WITH {_MOVES_SQL}
SELECT prev_postcode AS from_postcode, postcode AS to_postcode, count(*) AS n, max(distance_km) AS distance_km
FROM speeds
WHERE prev_postcode IS NOT NULL AND postcode IS NOT NULL AND prev_postcode <> postcode
GROUP BY 1, 2 ORDER BY n DESC, from_postcode, to_postcode LIMIT 100
"""
