"""Vectorised work on the UTF-8 bytes of many texts at once.

Arrow hands Python a column of texts as one byte buffer with offsets. The
functions here keep that form, so words and shingles are hashed by a few numpy
passes over the buffer instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The six ASCII characters that separate words: space and 0x09 to 0x0D.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits; bytes of other scripts count as letters.
MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def slices(
    batches: Iterable[pa.RecordBatch], text: int = 1, most_bytes: int = 2 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into (rows, bytes, offsets) of about ``most_bytes`` of text.

    ``text`` is the position of the text column; null texts count as empty. A
    single text longer than the bound makes a slice of its own.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(column):
            end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
            end = min(max(end, start + 1), len(column))
            yield (
                batch.slice(start, end - start),
                whole[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            start = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only; other bytes stay."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(count, _BASE, np.uint64), np.full(count, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SpanHashes:
    """64-bit hashes of any byte spans of a buffer, from one running sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + lengths)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all spans of ``width`` bytes, in order of their start."""
    spans = SpanHashes(data)
    found = spans.sums[width:] - spans.sums[: len(spans.sums) - width]
    found *= spans.down[: len(found)]
    return mix(found)


def words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word (one more entry ends the last)."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~separators[data]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    if len(cuts):  # words that run over from one text into the next
        cuts = cuts[solid[cuts] & solid[cuts + 1]]
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    Letters A-Z are lower-cased. A text of fewer words gives one shingle, the
    whole sequence; a text without words gives none.
    """
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets)
    hashes = SpanHashes(data)(starts, ends)
    count = max(0, len(hashes) - width + 1)
    joined = np.zeros(count, np.uint64)
    for k in range(width):
        joined = mix(joined + hashes[k : k + count])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for h in hashes[a:b]:
                short = mix(short + h)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
