"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.session import checkpoint_root
from swipeguard.sources.snapshots import write_snapshot


def _stored(edges: DataFrame) -> DataFrame:
    path = write_snapshot(edges, checkpoint_root(edges.sparkSession), "links")
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(node, component)``, the component being the
    smallest node reachable.  Nodes without links to others have no row.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and
    itself to the smallest of them.  Each round is a table of its own.
    """
    edges = _stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(low, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .distinct()
        )
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _stored(small.union(low).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("v", F.col("v").alias("component"))
    )
