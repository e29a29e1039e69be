"""One stored ledger that history loads and the screening stream both write to.

Every load adds a layer, a folder of rows that is never changed, as a partition
of a catalog table.  Two lasting views read the table: the ledger, which shows
the latest write of each key, and its ranking, each card's genuine rows from the
most recent.  They are defined once and follow every later load, in any session
that shares the catalog.

Small layers are merged as they pile up, so that each is at least twice as large
as all smaller ones together: a ledger of any age is read from few folders, and
a row is rewritten a few times only.  A merged layer joins the table before the
layers it replaces leave it.  Rows seen twice in between change nothing, nor does
a repeated load, because the latest write of a key wins whatever layer it is in.
So a stop at any point leaves a ledger that reads right.

One writer at a time.  Folders of merged layers stay on disk for those who still
read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators.dedup import latest_per_key
from swipeguard.plans.ledger import LEDGER_COLUMNS
from swipeguard.session import use_utc
from swipeguard.sources.history import GENUINE
from swipeguard.sources.snapshots import write_snapshot

#: Turn of a write: a screened payment is written after all history.
HISTORY, SCREENED = 0, 1

LEDGER_VIEW = """
CREATE VIEW IF NOT EXISTS {name} AS
SELECT row_key, {latest} FROM (
  SELECT row_key, max(struct(turn, seq, {values})) AS latest FROM {name}_layers GROUP BY row_key
)
"""

# Reads the layers itself, so that only the columns it shows are moved.
RANKING_VIEW = """
CREATE VIEW IF NOT EXISTS {name}_ranking AS
SELECT row_key, latest.card_id, latest.member_id, latest.amount, latest.transaction_ts, latest.postcode,
       rank() OVER (PARTITION BY latest.card_id ORDER BY latest.transaction_ts DESC, latest.amount DESC NULLS LAST)
         AS ranking
FROM (
  SELECT row_key, max(struct(turn, seq, card_id, transaction_ts, member_id, amount, postcode,
                             status = '{genuine}' AS genuine)) AS latest
  FROM {name}_layers GROUP BY row_key
)
WHERE latest.genuine AND latest.transaction_ts IS NOT NULL
"""

_COLUMNS = (
    "row_key string, card_id string, pos_id string, transaction_ts timestamp, member_id string, amount double, "
    "postcode string, status string, seq bigint, turn int"
)


def layers_to_merge(sizes: list[int]) -> list[int]:
    """Places of the layers to merge, so that every layer left is at least
    twice as large as all smaller ones together."""
    order = sorted(range(len(sizes)), key=lambda k: -sizes[k])
    together, first = 0, len(order)
    for at in range(len(order) - 1, 0, -1):
        together += sizes[order[at]]
        if sizes[order[at - 1]] < 2 * together:
            first = at - 1
    return order[first:]


@dataclass(frozen=True)
class StoredLedger:
    """The ledger published as ``name``, its layers below ``root``."""

    spark: SparkSession
    root: str
    name: str

    def publish(self) -> StoredLedger:
        """Declare table and views, unless they are there already."""
        use_utc(self.spark)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}_layers ({_COLUMNS}, layer string) "
            f"USING parquet PARTITIONED BY (layer) LOCATION '{self.root}/{self.name}-layers'"
        )
        latest = ", ".join(f"latest.{c}" for c in LEDGER_COLUMNS if c != "row_key")
        values = ", ".join(c for c in LEDGER_COLUMNS if c not in ("row_key", "seq"))
        self.spark.sql(LEDGER_VIEW.format(name=self.name, latest=latest, values=values))
        self.spark.sql(RANKING_VIEW.format(name=self.name, genuine=GENUINE))
        return self

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def ranking(self) -> DataFrame:
        return self.spark.table(f"{self.name}_ranking")

    def layers(self) -> dict[str, int]:
        """The layers' names and rows."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.name}_layers").collect()
        names = [row["partition"].partition("=")[2] for row in found]
        return {name: int(name.partition("-")[0]) for name in names}

    def store(self, rows: DataFrame, turn: int) -> DataFrame:
        """Merge ledger rows by ``row_key``; storing them again changes nothing.

        Returns ``rows`` as they were stored."""
        stored = self._add(rows.select(*LEDGER_COLUMNS, F.lit(turn).alias("turn")))
        layers = self.layers()
        names = list(layers)
        self.merge([names[k] for k in layers_to_merge(list(layers.values()))])
        return stored.select(*LEDGER_COLUMNS)

    def merge(self, names: list[str] | None = None) -> DataFrame | None:
        """Replace the named layers, or all, by one with the latest write of each key.

        Returns the rows of that layer, or None if there was nothing to merge."""
        names = list(self.layers()) if names is None else names
        if len(names) < 2:
            return None
        together = self.spark.table(f"{self.name}_layers").where(F.col("layer").isin(names)).drop("layer")
        write = together.withColumn("_write", F.struct("turn", "seq")).drop("turn", "seq")
        merged = self._add(latest_per_key(write, ["row_key"], "_write").select("*", "_write.*").drop("_write"))
        for name in names:
            self.spark.sql(f"ALTER TABLE {self.name}_layers DROP IF EXISTS PARTITION (layer='{name}')")
        return merged.select(*LEDGER_COLUMNS)

    def _add(self, rows: DataFrame) -> DataFrame:
        path = write_snapshot(rows, self.root, f"{self.name}-layer")
        stored = self.spark.read.schema(rows.schema).parquet(path)
        n = stored.count()
        if n:
            layer = f"{n}-{path.rpartition('-')[2]}"
            self.spark.sql(f"ALTER TABLE {self.name}_layers ADD PARTITION (layer='{layer}') LOCATION '{path}'")
        return stored
