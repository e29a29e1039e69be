"""Which cells of a fixed-size sketch are hit more than once by a hash column.

Every task counts its own hashes and hands on the cells it touched; the counts
of all tasks are added per block of cells.  Only one bit a cell reaches the
driver, so its size depends on the sketch alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 1 << 16
_FLUSH = 2_000_000


def cells_hit_twice(
    hashes: DataFrame, cells_of: Callable[[np.ndarray], np.ndarray], cells: int
) -> np.ndarray:
    """``hashes`` has one long column; ``cells_of`` gives the cells of an array
    of hashes, each below ``cells``.  Returns the cells' bits, eight a byte."""
    name = hashes.columns[0]

    def count(batches):
        held, size = [], 0
        for batch in batches:
            held.append(cells_of(batch[name].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))
            size += len(held[-1])
            if size > _FLUSH:
                yield touched(np.concatenate(held))
                held, size = [], 0
        if size:
            yield touched(np.concatenate(held))

    def touched(found: np.ndarray) -> pa.RecordBatch:
        found, times = np.unique(found, return_counts=True)
        blocks, starts = np.unique(found // _BLOCK, return_index=True)
        inside = (found % _BLOCK).astype("<u2")
        ends = np.append(starts[1:], len(found))
        spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(blocks.astype(np.int32)),
                pa.array([inside[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([inside[a:b][times[a:b] > 1].tobytes() for a, b in spans], pa.binary()),
            ],
            names=["block", "once", "again"],
        )

    def add(batches):
        block, total = None, np.zeros(_BLOCK, np.uint8)
        for batch in batches:
            for key, once, again in zip(*(batch[c].to_pylist() for c in ("block", "once", "again")), strict=True):
                if key != block:
                    if block is not None:
                        yield bits(block, total)
                    block, total = key, np.zeros(_BLOCK, np.uint8)
                for part in (once, again):
                    at = np.frombuffer(part, "<u2")
                    total[at] = np.minimum(total[at] + 1, 2)
        if block is not None:
            yield bits(block, total)

    def bits(block: int, total: np.ndarray) -> pa.RecordBatch:
        packed = np.packbits(total > 1, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([packed], pa.binary())], names=["block", "bits"]
        )

    merged = (
        hashes.mapInArrow(count, "block int, once binary, again binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(add, "block int, bits binary")
    )
    out = np.zeros(-(-cells // _BLOCK) * _BLOCK // 8, np.uint8)
    for block, packed in merged.toLocalIterator():
        out[block * _BLOCK // 8 : (block + 1) * _BLOCK // 8] = np.frombuffer(packed, np.uint8)
    return out


def is_set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
