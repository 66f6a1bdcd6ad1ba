"""A Bloom filter of the hashes that may occur more than once.

Each hash marks a few cells of a fixed-size table, and a cell remembers
whether it was marked once or at least twice. A hash may repeat only if all its
cells were marked twice; every other hash is certainly unique. Tasks build the
table for their own rows, and only marked cells are exchanged, so building it
moves a few bytes per row.

The table never exceeds ``2 ** bits`` bits. With far more hashes than that it
fills up and lets more unique rows through, which costs time but no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

SEGMENT_BITS = 20


def cells(hashes: np.ndarray, bits: int, probes: int) -> np.ndarray:
    """The cells of each hash, one row per probe."""
    steps = np.arange(probes, dtype=np.uint64)[:, None]
    odd = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes + steps * odd * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.uint32)


def _marks(hashed: Callable, bits: int, probes: int, most: int = 4 << 20) -> Callable:
    """Emit, for each segment of the table, the cells that a task has marked once and twice."""

    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        segment = found >> np.uint32(SEGMENT_BITS)
        edges = np.append(np.flatnonzero(np.diff(segment, prepend=-1)), len(found))
        parts = [(int(segment[a]), found[a:b], found[a:b][counts[a:b] > 1]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([p[0] for p in parts], pa.int32()),
                pa.array([p[1].tobytes() for p in parts], pa.binary()),
                pa.array([p[2].tobytes() for p in parts], pa.binary()),
            ],
            ["segment", "once", "twice"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for hashes in hashed(batches):
            marked = cells(hashes, bits, probes)
            marked = np.sort(marked, 0)
            fresh = np.ones(marked.shape, bool)  # a cell that one hash marks again counts once
            fresh[1:] = marked[1:] != marked[:-1]
            held.append(marked[fresh])
            size += held[-1].size
            if size >= most:
                yield from flush(held)
                held, size = [], 0
        if size:
            yield from flush(held)

    return run


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the marks of all tasks; memory holds one bit table per segment of this partition."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    low = np.uint32((1 << SEGMENT_BITS) - 1)
    for batch in batches:
        for segment, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen = once.setdefault(segment, np.zeros(1 << SEGMENT_BITS, bool))
            again = twice.setdefault(segment, np.zeros(1 << SEGMENT_BITS, bool))
            marked = np.frombuffer(a, np.uint32) & low
            again[marked[seen[marked]]] = True
            seen[marked] = True
            again[np.frombuffer(b, np.uint32) & low] = True
    for segment, again in twice.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())],
            ["segment", "bits"],
        )


def repeated_cells(rows: DataFrame, hashed: Callable, bits: int = 27, probes: int = 2) -> Broadcast:
    """Build the filter over ``rows`` and send it to all executors.

    ``hashed`` turns a task's record batches into arrays of 64-bit hashes. The
    broadcast table has at most ``2 ** bits / 8`` bytes.
    """
    spark = rows.sparkSession
    marks = rows.mapInArrow(_marks(hashed, bits, probes), "segment int, once binary, twice binary")
    merged = marks.repartition("segment").mapInArrow(_merge, "segment int, bits binary")
    table = np.zeros(1 << (bits - 3), np.uint8)
    width = 1 << (SEGMENT_BITS - 3)
    for row in merged.collect():
        table[row.segment * width : (row.segment + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(table)


def may_repeat(table: np.ndarray, hashes: np.ndarray, bits: int = 27, probes: int = 2) -> np.ndarray:
    """Whether each hash may occur more than once; never false for one that does."""
    marked = cells(hashes, bits, probes)
    return ((table[marked >> np.uint32(3)] >> (np.uint32(7) - (marked & np.uint32(7))).astype(np.uint8)) & 1).astype(bool).all(0)
