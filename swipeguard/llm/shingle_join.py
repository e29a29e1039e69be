"""Documents that share most of their word shingles: an exact Jaccard join.

Texts are lower-cased (A-Z only) and split at blanks and the control characters
from tab to carriage return.  A document's set holds the hashes of its distinct
runs of three words; a shorter text is one shingle.  Two documents are linked
when the intersection of their sets is at least ``LEAST`` of the union, and
every document gets the smallest document id its links lead to.

* Linked sets differ in few shingles for their size.  So sizes are cut into
  bands, and the sets of a band into one part more than linked sets can differ
  in: two linked sets have an equal part.  A tile is a band and the content of a
  part; only documents of one tile are compared.  A document near the upper edge
  of its band also visits the next one.
* Every set has a bitmap of hashed parities.  Differing bits are no more than
  the differing shingles, so their count bounds the overlap from above.
* What passes is settled by intersecting the sorted hashes.

A tile's members are first compared with its centre only, which settles groups of
copies without comparing all their pairs.  Tiles whose members are then still
in different groups are compared in full, large ones in bounded parts.  Equal
sets are joined as one.

A text without words, null included, has no shingles and is linked with
nothing.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents, stored
from swipeguard.operators.components import connected_components

SHINGLE_WORDS = 3
#: Least share of the union that two linked sets have in common, as a fraction.
LEAST = (90, 100)
#: Sets of one tile that are compared in one task.
PART = 4_096
_BAND = 1.5
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX[1]
    values = (values ^ values >> np.uint64(29)) * _MIX[2]
    return values ^ values >> np.uint64(32)


def shingles(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(len(words), shingle_words)
    mixed = np.full(max(0, len(words) - size + 1) if words else 0, size, np.uint64)
    for k in range(size):
        mixed = _mixed(mixed * _MIX[0] + hashes[k : k + len(mixed)])
    return np.unique(mixed)


def band_edges(longest: int) -> list[int]:
    """Where the bands of set sizes begin, up to one beyond ``longest``."""
    edges = [1]
    while edges[-1] <= longest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * _BAND)))
    return edges


def tile_keys(hashes: np.ndarray, least: tuple[int, int] = LEAST) -> np.ndarray:
    """The tiles a set belongs to, as signed 64-bit numbers."""
    part, whole = least
    edges = band_edges(len(hashes) * whole // part + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)))
    keys = []
    for band, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        # The larger of two linked sets lies in the band.
        if len(hashes) >= high or whole * len(hashes) < part * low:
            continue
        # One part to spare: an empty one says nothing.
        parts = 2 * (high - 1) * (whole - part) // (whole + part) + 2
        bounds = (np.arange(1, parts, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts) << np.uint64(32)
        cuts = np.concatenate(([0], np.searchsorted(hashes, bounds), [len(hashes)]))
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        numbered = np.arange(parts, dtype=np.uint64) + np.uint64((band + 1) << 32)
        found = _mixed(content + numbered * _MIX[0])
        filled = np.diff(cuts) > 0
        keys.append(found[filled] if filled.sum() >= parts - 1 else found)
    return np.concatenate(keys).view(np.int64)


def parity_bits(hashes: np.ndarray) -> bytes:
    """A bit for each bucket of hashes, set if their number is odd; about as
    many buckets as hashes, and a power of two."""
    buckets = max(256, 1 << (len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _folded(bits: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, all as short as the shortest."""
    width = min(map(len, bits))
    rows = np.zeros((len(bits), width), np.uint8)
    for k, own in enumerate(bits):
        rows[k] = np.bitwise_xor.reduce(np.frombuffer(own, np.uint8).reshape(-1, width), axis=0)
    return rows.view(np.uint64)


def _may_link(differing: np.ndarray, both: np.ndarray, least: tuple[int, int]) -> np.ndarray:
    """Whether sets with ``both`` shingles together can be linked if at least
    ``differing`` are in one of them only."""
    part, whole = least
    return (part + whole) * (both - differing.astype(np.int64)) >= 2 * part * both


def _describe(docs: DataFrame, shingle_words: int, least: tuple[int, int]) -> DataFrame:
    """Every row with its set: doc_id, row_key, n_shingles, node (a hash of the
    set, null if it is empty), bits and tiles."""

    def describe(batch) -> dict:
        sets = [shingles(t, shingle_words) for t in batch["text"].to_pylist()]
        nodes = [int(_mixed(s.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets]
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_shingles": [len(s) for s in sets],
            "node": nodes,
            "bits": [parity_bits(s) if len(s) else b"" for s in sets],
            "tiles": [tile_keys(s, least) if len(s) else [] for s in sets],
        }

    return map_batches(
        _with_row_key(docs), describe,
        "doc_id long, row_key long, n_shingles long, node long, bits binary, tiles array<long>",
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))


def _centre_with_all(tiles: DataFrame) -> DataFrame:
    """Each member of a tile with the member that shares most tiles: what many
    were copied from differs less from them than they do from each other."""
    shared = tiles.groupBy("node").agg(F.count("*").alias("n"))
    centre = tiles.join(shared, "node").groupBy("tile").agg(F.max(F.struct("n", "node")).alias("centre"))
    pairs = tiles.join(centre, "tile").select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
    return pairs.where("a != b").distinct()


def _within_bound(pairs: DataFrame, sets: DataFrame, least: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) whose bitmaps allow a link."""
    side = {x: sets.select(F.col("node").alias(x), F.struct("n_shingles", "bits").alias(f"of_{x}")) for x in "ab"}

    def bound(batches):
        for batch in batches:
            one, other = (batch[c].to_pylist() for c in ("of_a", "of_b"))
            near = np.zeros(batch.num_rows, bool)
            for k, (x, y) in enumerate(zip(one, other, strict=True)):
                p, q = _folded([x["bits"], y["bits"]])
                both = np.array(x["n_shingles"] + y["n_shingles"])
                near[k] = _may_link(np.bitwise_count(p ^ q).sum(), both, least)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return pairs.join(side["b"], "b").join(side["a"], "a").mapInArrow(bound, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, least: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) that are linked, by intersecting their shingles."""
    part, whole = least
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    texts = _with_row_key(docs).join(sets.select("node", "row_key").join(wanted, "node"), "row_key")
    side = {x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"}

    def intersect(batches):
        hashes = lru_cache(maxsize=64)(lambda text: shingles(text, shingle_words))
        for batch in batches:
            linked = []
            for x, y in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), strict=True):
                one, other = hashes(x), hashes(y)
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(whole * common >= part * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(side["b"], "b").join(side["a"], "a").mapInArrow(intersect, "a long, b long")


def _compared_in_full(tiles: DataFrame, sets: DataFrame, groups: DataFrame, least: tuple[int, int], part: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a tile and whose sizes and
    bitmaps allow a link.  ``groups`` has node and component."""
    member = tiles.select("tile", "node").join(groups, "node", "left").select(
        "tile", "node", F.coalesce("component", "node").alias("component")
    )
    split = member.groupBy("tile").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high")
    parts = F.ceil(F.col("n") / part).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")),
    )
    met = (
        member.join(split.select("tile", "n"), "tile")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("tile", "node", "component", F.explode(meetings).alias("met"))
        .select("tile", "met.low", "met.high", "node", "component")
        .join(sets.select("node", "n_shingles", "bits"), "node")
    )
    cell = ["tile", "low", "high"]
    least_part, whole = least

    def pairs_of(rows: pa.Table):
        node, component, size = (rows[c].to_numpy() for c in ("node", "component", "n_shingles"))
        bits = _folded(rows["bits"].to_pylist())
        for k in range(len(node) - 1):
            rest = slice(k + 1, None)
            near = (component[rest] != component[k]) & _may_link(
                np.bitwise_count(bits[rest] ^ bits[k]).sum(1), size[rest] + size[k], least
            )
            if near.any():
                other = node[rest][near]
                yield np.minimum(other, node[k]), np.maximum(other, node[k])

    def compare(batches):
        rest = None
        for batch in (*batches, None):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = table if rest is None else pa.concat_tables([rest, table])
            if rest is None or not rest.num_rows:
                continue
            keys = np.stack([rest[c].to_numpy().astype(np.int64) for c in cell])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            if batch is None:
                edges.append(rest.num_rows)
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                found = list(pairs_of(rest.slice(start, end - start)))
                if found:
                    columns = [pa.array(np.concatenate(side)) for side in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])
            rest = rest.slice(edges[-1])

    ordered = met.repartition(*cell).sortWithinPartitions(*cell)
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least: tuple[int, int] = LEAST, part: int = PART
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row."""
    rows = stored(_describe(docs, shingle_words, least), "shingle-sets")
    with_words = rows.where("node is not null")
    names = with_words.groupBy("node").agg(F.min("row_key").alias("row_key"), F.min("doc_id").alias("low"))
    sets = stored(
        with_words.join(names.select("node", "row_key"), ["node", "row_key"], "left_semi").dropDuplicates(["node"]),
        "distinct-shingle-sets",
    )
    keyed = sets.select("node", F.explode("tiles").alias("tile"))
    shared = keyed.groupBy("tile").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    tiles = stored(keyed.join(shared.where("first != last").select("tile"), "tile"), "shared-tiles")

    near = stored(_within_bound(_centre_with_all(tiles), sets, least), "near-pairs")
    links = stored(_links(near, sets, docs, shingle_words, least), "shingle-links")
    groups = stored(connected_components(links), "shingle-groups")
    more = stored(_compared_in_full(tiles, sets, groups, least, part), "near-pairs")
    more_links = stored(_links(more, sets, docs, shingle_words, least), "shingle-links")
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more_links)
    components = connected_components(joined)

    named = names.join(components, "node", "left").select(
        "node", "low", F.coalesce("component", "node").alias("component")
    )
    named = stored(named, "shingle-components")
    smallest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    found = named.join(smallest, "component").select("node", "component_id")
    return rows.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its set and its group."""
    return similar_documents(read_documents(spark, folder))
