"""Pack documents into sequences of a fixed token capacity.

Only lengths matter for the plan, and there are no more of them than the
capacity, so the plan is made from the histogram of lengths and is as small for
a billion documents as for a thousand.  It follows the linear grouping scheme:

1. Lengths over a quarter of the capacity are sorted and cut into groups of
   equal cardinality; each length counts as its group's largest.
2. For these few sizes the best mix of configurations (how many documents of
   each size share a sequence) is a small linear program, solved by generating
   columns and rounded down.
3. The actual documents take their groups' places; what rounding up had
   reserved is free again.  Sequences whose room is too small to count on a
   document that fits give their documents back.
4. Documents left over and all small ones go, longest first, where they leave
   the least room, or open new sequences.

Every document then finds its place by its rank among those of its length.
Ranks are counted in bounded shares of a length, so one very common length is
spread over many tasks.

Longer documents are cut into pieces of the full capacity, the first being the
shorter one.  A null text is an empty document: one end token.  Repeated rows
are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents, stored
from swipeguard.llm.word_cache import word_cached_encoder

CAPACITY = 2048
#: Groups of large lengths, and the share of the capacity above which a length
#: is large.
GROUPS = 64
LARGE = 4
#: Room too small to count on a document that fits.
WASTE = 256
#: Pieces of one length that are ranked in one task, about.
SHARE_ROWS = 1_000_000


@dataclass
class Sequences:
    """``count`` sequences with the same content: length -> pieces of it."""

    count: int
    content: Counter = field(default_factory=Counter)

    def room(self, capacity: int) -> int:
        return capacity - sum(length * n for length, n in self.content.items())


def _groups(histogram: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths, largest first, in groups of equal cardinality: [[length, n], ...]."""
    each = max(1, -(-sum(histogram.values()) // groups))
    out: list[list[list[int]]] = [[]]
    left = each
    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        while n:
            if not left:
                out.append([])
                left = each
            taken = min(n, left)
            out[-1].append([length, taken])
            n -= taken
            left -= taken
    return [group for group in out if group]


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable way to fill a sequence: pieces of each size."""
    best = np.zeros(capacity + 1)
    choices = []
    for _ in range(capacity // int(sizes.min())):
        options = np.tile(best, (len(sizes) + 1, 1))
        for i, size in enumerate(sizes.tolist()):
            options[i, size:] = np.maximum(options[i, size:], best[: capacity + 1 - size] + worth[i])
        options[-1] += 1e-12  # adding nothing wins a tie
        choice = options.argmax(0)
        choices.append(choice)
        best = options[choice, np.arange(capacity + 1)]
    room, counts = capacity, np.zeros(len(sizes))
    for choice in reversed(choices):
        pick = choice[room]
        if pick < len(sizes):
            counts[pick] += 1
            room -= int(sizes[pick])
    return counts


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences to fill with each, never placing
    more than is wanted."""
    basis = np.diag((capacity // sizes).astype(float))
    amounts = wanted / np.diag(basis)
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(basis)
        worth = inverse.sum(0)
        column = _best_configuration(sizes, worth, capacity)
        if worth @ column <= 1 + 1e-6:
            break
        change = inverse @ column
        limits = np.full(len(sizes), np.inf)
        np.divide(amounts, change, out=limits, where=change > 1e-9)
        leaving = int(limits.argmin())
        amounts = np.maximum(amounts - limits[leaving] * change, 0)
        amounts[leaving] = limits[leaving]
        basis[:, leaving] = column
    return [(basis[:, i].astype(int), int(amounts[i] * (1 - 1e-9))) for i in range(len(sizes))]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Sequences]:
    """Fill sequences with all pieces of the histogram (length -> pieces)."""
    rest = Counter({length: n for length, n in histogram.items() if length < capacity and n})
    plan = [Sequences(histogram[capacity], Counter({capacity: 1}))] if histogram.get(capacity) else []
    large = {length: n for length, n in rest.items() if length > capacity // LARGE}
    open_sequences: list[Sequences] = []
    if large:
        by_size: dict[int, list[list[int]]] = {}
        for group in _groups(large, GROUPS):
            by_size.setdefault(group[0][0], []).extend(group)
        sizes = np.array(list(by_size))
        queues = list(by_size.values())
        wanted = np.array([sum(n for _, n in queue) for queue in queues], float)
        for counts, times in configurations(sizes, wanted, capacity):
            open_sequences += _take_documents(queues, counts, times)
        open_sequences = [s for s in open_sequences if not 0 < s.room(capacity) < WASTE]
        for sequences in open_sequences:
            for length, n in sequences.content.items():
                rest[length] -= n * sequences.count
    return plan + _best_fit(open_sequences, rest, capacity)


def _take_documents(queues: list[list[list[int]]], counts: np.ndarray, times: int) -> list[Sequences]:
    """Put actual lengths in the places of ``times`` equal configurations."""
    out = []
    used = [(queues[i], int(n)) for i, n in enumerate(counts) if n]
    while times:
        # As many sequences as the lengths at the heads of the queues last for.
        alike = min([times, *(queue[0][1] // n for queue, n in used)]) or 1
        content: Counter = Counter()
        for queue, n in used:
            wanted = n * alike
            while wanted:
                length, there = queue[0]
                taken = min(wanted, there)
                content[length] += taken
                queue[0][1] -= taken
                wanted -= taken
                if not queue[0][1]:
                    queue.pop(0)
        out.append(Sequences(alike, Counter({length: n // alike for length, n in content.items()})))
        times -= alike
    return out


def _best_fit(sequences: list[Sequences], rest: Counter, capacity: int) -> list[Sequences]:
    """Add the remaining pieces, longest first, each to the fullest sequence it
    fits in.  Sequences with equal room are handled together."""
    by_room: dict[int, list[Sequences]] = defaultdict(list)
    for s in sequences:
        by_room[s.room(capacity)].append(s)

    def add(old: Sequences, count: int, length: int, n: int, room: int) -> None:
        if count:
            by_room[room - n * length].append(Sequences(count, old.content + Counter({length: n})))

    for length in sorted((x for x in rest if rest[x]), reverse=True):
        left = rest[length]
        for room in sorted(r for r in by_room if r >= length):
            here = by_room[room]
            while left and here:
                old = here.pop()
                each = room // length
                full = min(old.count, left // each)
                add(old, full, length, each, room)
                left -= full * each
                if full < old.count:
                    part = int(left > 0)
                    add(old, part, length, left, room)
                    left = 0
                    if old.count - full - part:
                        here.append(Sequences(old.count - full - part, old.content))
            if not left:
                break
        if left:
            each = capacity // length
            add(Sequences(0), left // each, length, each, capacity)
            add(Sequences(0), int(left % each > 0), length, left % each, capacity)
    return [s for same in by_room.values() for s in same]


def places(plan: list[Sequences]) -> np.ndarray:
    """The plan by length and rank: rows of length, first rank, pieces in each
    sequence, first sequence and offset, sorted."""
    ranks: Counter = Counter()
    rows = []
    first = 0
    for sequences in plan:
        offset = 0
        for length, n in sequences.content.items():
            rows.append((length, ranks[length], n, first, offset))
            ranks[length] += n * sequences.count
            offset += n * length
        first += sequences.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``capacity`` and a
    ``piece_key`` to tell them apart) with sequence_id and offset."""
    counted = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    table = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counted, capacity)))
    shares = 8 + max(counted.values(), default=0) // SHARE_ROWS
    shared = pieces.withColumn("_share", F.pmod("piece_key", F.lit(shares)).cast("int"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        shared.groupBy("length", "_share")
        .agg(F.count("*").alias("n"))
        .select("length", "_share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    )
    in_share = Window.partitionBy("length", "_share").orderBy("piece_key")
    ranked = (
        shared.withColumn("_rank", F.row_number().over(in_share))
        .join(sizes, ["length", "_share"])
        .withColumn("_rank", F.col("_rank") + F.col("_before") - 1)
        .select(*pieces.columns, "_rank")
    )

    names = pieces.columns

    def key(length, rank):
        """Length and rank in one sortable number."""
        return length * 2**48 + rank

    def place(batch) -> dict:
        rows = table.value
        length, rank = (batch[c].to_numpy().astype(np.int64) for c in ("length", "_rank"))
        at = np.searchsorted(key(rows[:, 0], rows[:, 1]), key(length, rank), side="right") - 1
        _, first_rank, n, first, offset = rows[at].T
        inside = rank - first_rank
        return {c: batch[c] for c in names} | {
            "sequence_id": first + inside // n,
            "offset": offset + inside % n * length,
        }

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(ranked, place, f"{kinds}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Every text's ids and an end token, cut into pieces: doc_id, piece, start,
    length and ids (binary), with piece_key."""

    def cut(batch) -> dict:
        end = np.array([end_id], "<u4").tobytes()
        names = ("doc_id", "piece", "start", "length", "ids", "piece_key")
        out: dict[str, list] = {name: [] for name in names}
        texts = word_cached_encoder(tokenizer_file).encode(batch["text"].to_pylist())
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
            ids += end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                part = ids[4 * a : 4 * b]
                key = zlib.crc32(part, piece) << 31 ^ hash((doc_id, piece)) & 0x3FFFFFFFFFFFFFFF
                for name, item in zip(names, (doc_id, piece, a, b - a, part, key), strict=True):
                    out[name].append(item)
        return out

    return map_batches(
        id_and_text(docs), cut, "doc_id long, piece int, start long, length long, ids binary, piece_key long"
    )


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its ids and its place: doc_id, piece, start, length,
    ids, sequence_id and offset."""
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity), "token-pieces")
    return pack(pieces, capacity).drop("piece_key")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_documents(spark, folder), tokenizer_file)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(checked, "token-pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
