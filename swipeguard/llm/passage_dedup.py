"""Remove passages that an earlier document has already, word by word.

A window is ``WINDOW_WORDS`` consecutive words.  Every word covered by a window
that also starts in a document with a smaller id is removed.

A count-min sketch spares most windows the shuffle.  Each window is counted
under its rarest-looking part: of the shorter word runs inside it, the one with
the smallest hash.  Equal windows have the same one, so the part's count, and
the sketch's estimate of it, never falls below the number of documents that
hold the window.  The sketches of all partitions are added up; a second pass
groups only windows whose estimate says they may be repeated, and groups them
exactly.  The sketch has a fixed size: when it fills up, more windows are
grouped, and the result stays the same.

Neighbouring windows with the same part are first grouped as one stretch.  If
an earlier document has the whole stretch, all its windows are settled by one
row.  The first document with a window always has an unsettled stretch around
it, so the windows of unsettled stretches are all that remains to be grouped
one by one.

Words are what stands between blanks and the control characters from tab to
carriage return.  A null text is empty; texts shorter than a window stay whole.
Rows with the same id are one document, and a null id is never an earlier one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents, stored
from swipeguard.llm.sketch import cells_hit_twice, is_set

WINDOW_WORDS = 50
PART_WORDS = 20
#: Cells of each of the sketch's two rows: 16 MB of bits in all.
SKETCH_CELLS = 1 << 26
_FACTOR = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def _sketch_cells(cells: int):
    def cells_of(hashes: np.ndarray) -> np.ndarray:
        first = hashes % np.uint64(cells)
        second = (hashes >> np.uint64(32)) * np.uint64(_FACTOR) >> np.uint64(20)
        return np.concatenate([first, second % np.uint64(cells) + np.uint64(cells)]).astype(np.int64)

    return cells_of


class _Powers:
    """Powers of the factor and of its inverse, grown as texts need them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            inverse = pow(_FACTOR, -1, _MODULUS)
            cls.up = np.cumprod(np.append(np.uint64(1), np.full(size, _FACTOR, np.uint64)))
            cls.down = np.cumprod(np.append(np.uint64(1), np.full(size, inverse, np.uint64)))
        return cls.up[:n], cls.down[:n]


class WordHashes:
    """Hashes of all word runs of a text, from sums over its beginning."""

    def __init__(self, words: list[bytes]):
        digest = xxhash.xxh64_intdigest
        single = np.fromiter(map(digest, words), np.uint64, len(words))
        up, self._down = _Powers.of(len(words) + 1)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(single * up[:-1])))

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(words: list[bytes]) -> tuple[WordHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, and for every stretch of windows its part, first and last window."""
    hashes = WordHashes(words)
    starts = np.arange(len(words) - PART_WORDS + 1)
    parts = _smallest(hashes.runs(starts, starts + PART_WORDS), WINDOW_WORDS - PART_WORDS + 1)
    first = np.concatenate(([0], np.flatnonzero(parts[1:] != parts[:-1]) + 1))
    return hashes, parts[first], first, np.append(first[1:], len(parts)) - 1


def _long_texts(batch):
    for row, text in enumerate(batch["text"].to_pylist()):
        words = text.encode("utf-8", "surrogatepass").split()
        if len(words) >= WINDOW_WORDS:
            yield row, words


def covered_words(docs: DataFrame, sketch_cells: int = SKETCH_CELLS) -> DataFrame:
    """Spans of removed words: doc_id, first and end (exclusive), overlapping."""
    texts = id_and_text(docs).where("doc_id is not null")
    cells_of = _sketch_cells(sketch_cells)

    def parts(batches):
        for batch in batches:
            found = [np.unique(stretches(words)[1]) for _, words in _long_texts(batch)]
            flat = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat)], names=["part"])

    repeated = docs.sparkSession.sparkContext.broadcast(
        cells_hit_twice(texts.mapInArrow(parts, "part long"), cells_of, 2 * sketch_cells)
    )

    def estimate(batch) -> dict:
        ids = batch["doc_id"].to_pylist()
        out: dict[str, list] = {"doc_id": [], "first": [], "stretch": [], "windows": []}
        for row, words in _long_texts(batch):
            hashes, part, first, last = stretches(words)
            maybe = is_set(repeated.value, cells_of(part)).reshape(2, -1).all(0)
            first, last = first[maybe], last[maybe]
            if not len(first):
                continue
            starts = np.arange(len(words) - WINDOW_WORDS + 1)
            windows = hashes.runs(starts, starts + WINDOW_WORDS).view(np.int64)
            out["doc_id"] += [ids[row]] * len(first)
            out["first"] += first.tolist()
            out["stretch"] += hashes.runs(first, last + WINDOW_WORDS).view(np.int64).tolist()
            out["windows"] += [windows[a : b + 1] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        return out

    maybe = stored(
        map_batches(texts, estimate, "doc_id long, first int, stretch long, windows array<long>"),
        "repeated-stretches",
    )
    length = F.size("windows")
    owners = maybe.groupBy("stretch", length.alias("n")).agg(F.min("doc_id").alias("owner"))
    owned = maybe.withColumn("n", length).join(owners, ["stretch", "n"])
    settled = owned.where("owner < doc_id").select(
        "doc_id", "first", (F.col("first") + F.col("n") + WINDOW_WORDS - 1).alias("end")
    )
    windows = owned.where("owner = doc_id").select(
        "doc_id", "first", F.posexplode("windows").alias("place", "window")
    )
    first_owner = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last")
        .select("window", "owner")
    )
    start = F.col("first") + F.col("place")
    single = (
        windows.join(first_owner, "window")
        .where("owner < doc_id")
        .select("doc_id", start.alias("first"), (start + WINDOW_WORDS).alias("end"))
    )
    return settled.union(single)


def remove_passages(docs: DataFrame, sketch_cells: int = SKETCH_CELLS) -> DataFrame:
    """Every row's doc_id, n_words, n_removed and kept_text, the words left
    joined by one space."""
    spans = (
        covered_words(docs, sketch_cells)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "end")).alias("spans"))
        .withColumnRenamed("doc_id", "covered_id")
    )

    def cut(batch) -> dict:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_text": []}
        for text, firsts, ends in zip(*(batch[c].to_pylist() for c in ("text", "firsts", "ends")), strict=True):
            words = text.encode("utf-8", "surrogatepass").split()
            kept = words
            if firsts:
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, np.array(firsts), 1)
                np.add.at(steps, np.array(ends), -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept_text"].append(b" ".join(kept).decode("utf-8", "surrogatepass"))
        return out | {"doc_id": batch["doc_id"]}

    joined = id_and_text(docs).join(spans, F.col("doc_id") == F.col("covered_id"), "left")
    return map_batches(
        joined.select("doc_id", "text", F.col("spans.first").alias("firsts"), F.col("spans.end").alias("ends")),
        cut,
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's removed words and a digest of what is left."""
    return remove_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
