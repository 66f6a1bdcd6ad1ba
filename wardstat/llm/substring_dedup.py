"""Remove byte strings that occur earlier in the corpus, by merging sorted suffixes.

Sorting every suffix of a corpus would move a hundred bytes for each of its
bytes. Two steps leave only the suffixes that matter, without losing a repeat:

1. *Anchors.* A position is an anchor if the hash of the ``GRAM`` bytes there is
   the smallest of some ``LENGTH`` bytes around it. Equal strings have equal
   anchors, so every repeated string of ``LENGTH`` bytes holds a shared one.
2. *Repeats.* A Bloom filter drops anchors whose gram occurs only once.

Each task sorts the suffixes at its remaining anchors, joins equal ones and
sends them as front-coded runs: each suffix tells only where it departs from the
one before, and all is compressed. Runs meet by gram and are combined by a loser tree that carries
common-prefix lengths, so no prefix is compared twice. Neighbours in the merged
order with long common prefixes, and equal bytes before the anchor, then show
which strings occurred earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.repeat_filter import may_repeat, repeated_cells
from wardstat.llm.tables import TEXT_ID, read_documents, stored, with_text_ids
from wardstat.llm.text_bytes import mix, rolling_hashes, slices

LENGTH = 100
GRAM = 36
# Anchors are at most this far into a repeated string.
REACH = LENGTH - GRAM
# A suffix is compared by the bytes from its anchor on, then by those before it, backwards.
WIDTH = LENGTH + REACH
FILTER_BITS = 28
# Text bytes whose anchors meet in one group of runs, and anchors in a run.
PART_BYTES = 16 << 20
RUN = 100_000

# Stands for a missing doc_id; such texts count as the earliest and stay whole.
NO_ID = -(1 << 63)
# Text bytes whose hashes a task holds at a time.
SLICE_BYTES = 1 << 20

RUN_SCHEMA = "part int, anchors long, common binary, rest binary, doc binary, position binary, after binary, before binary"


def _sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, in log(width) passes."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = best(x[: len(x) - step], x[step:])
        have += step
    return x


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of all texts in a buffer, their gram hashes and their texts."""
    count = len(data) - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = rolling_hashes(data, GRAM)
    padded = np.concatenate([hashes, np.full(max(0, REACH + 1 - count), np.uint64(0xFFFFFFFFFFFFFFFF))])
    least = _sliding(padded, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    least = _sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)
    at = np.flatnonzero(least[:count] == hashes)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + GRAM <= offsets[text + 1]
    at, text = at[inside], text[inside]
    return at, hashes[at], text


def _gram_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for _, data, offsets in slices(batches, most_bytes=SLICE_BYTES):
        yield anchors(data, offsets)[1]


def _common(records: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before it."""
    out = np.zeros(len(records), np.uint8)
    if len(records) > 1:
        differ = records[1:] != records[:-1]
        out[1:] = np.where(differ.any(1), differ.argmax(1), WIDTH)
    return out


def _packed(column: np.ndarray) -> bytes:
    return pa.compress(column.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _runs(table: Broadcast, parts: int):
    """Each task's sorted runs; spans that the task itself shows to be repeated come with part -1."""

    def contexts(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        after = np.minimum(LENGTH, offsets[text + 1] - at)
        before = np.minimum(REACH, at - offsets[text])
        place = np.hstack([at[:, None] + np.arange(LENGTH), at[:, None] - 1 - np.arange(REACH)])
        used = np.hstack([np.arange(LENGTH) < after[:, None], np.arange(REACH) < before[:, None]])
        return np.where(used, data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint8), after, before

    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        records, part, doc, position, after, before = (np.concatenate(x) for x in zip(*held, strict=True))
        rows = np.ascontiguousarray(records).view(f"S{WIDTH}").ravel()
        order = np.lexsort((position, doc, rows, part))
        records, part, doc, position, after, before = (x[order] for x in (records, part, doc, position, after, before))
        common = _common(records)
        same = np.zeros(len(part), bool)
        same[1:] = (common[1:] == WIDTH) & (part[1:] == part[:-1]) & (after[1:] == after[:-1]) & (before[1:] == before[:-1])
        spans = same & (after + before >= LENGTH)
        groups = [(-1, np.flatnonzero(spans))]
        kept = np.flatnonzero(~same)
        edges = np.flatnonzero(np.diff(part[kept], prepend=-1, append=-1))
        groups += [(int(part[kept[a]]), kept[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        out = []
        for number, at in groups:
            shared = _common(records[at]) if number >= 0 else np.zeros(0, np.uint8)
            rest = records[at][np.arange(WIDTH) >= shared[:, None]] if number >= 0 else shared
            columns = (shared, rest, doc[at], position[at].astype(np.int32), after[at].astype(np.uint8), before[at].astype(np.uint8))
            out.append((number, len(at), *[_packed(c) for c in columns]))
        names = [f.split()[0] for f in RUN_SCHEMA.split(", ")]
        types = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, data, offsets in slices(batches, most_bytes=SLICE_BYTES):
            at, hashes, text = anchors(data, offsets)
            again = may_repeat(table.value, hashes, FILTER_BITS)
            at, hashes, text = at[again], hashes[again], text[again]
            if len(at):
                ids = rows.column(0).fill_null(NO_ID).to_numpy()[text]
                records, after, before = contexts(data, offsets, at, text)
                held.append((records, (mix(hashes) % np.uint64(parts)).astype(np.int64), ids, at - offsets[text], after, before))
                size += len(at)
            if size >= RUN:
                yield from flush(held)
                held, size = [], 0
        if held:
            yield from flush(held)

    return run


def _prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two records that agree in the first ``known`` bytes."""
    while known < WIDTH and a[known : known + 16] == b[known : known + 16]:
        known += 16
    end = min(WIDTH, known + 16)
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, WIDTH)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of records with known common prefixes.

    Every contender carries the length of its common prefix with the last
    record put out. The one that shares more is smaller; only at equal lengths
    are bytes compared, from there on. Returns run and place of each record in
    order, and the common prefix with the record before it.
    """
    width = 1 << max(0, (len(runs) - 1).bit_length())
    heads, places = [r[0][0] if r[0] else None for r in runs] + [None] * (width - len(runs)), [0] * width
    shared = [0] * width
    losers = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser then carries its prefix in common with the winner."""
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        both = _prefix(x, y, shared[a])
        if both == WIDTH or x[both] < y[both]:
            shared[b] = both
            return a, b
        shared[a] = both
        return b, a

    def build(node: int) -> int:
        if node >= width:
            return node - width
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    of_run, of_place, common = [], [], []
    while heads[winner] is not None:
        of_run.append(winner)
        of_place.append(places[winner])
        common.append(shared[winner])
        records, prefixes = runs[winner]
        places[winner] = at = places[winner] + 1
        heads[winner], shared[winner] = (records[at], prefixes[at]) if at < len(records) else (None, 0)
        node = (winner + width) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    return of_run, of_place, common


def repeated_spans(
    records: np.ndarray, common: np.ndarray, doc: np.ndarray, position: np.ndarray, after: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes around each anchor lie in a string that occurred earlier: row, start, end.

    ``records`` are sorted and ``common`` their prefixes in common. A string that
    starts ``i`` bytes before the anchor equals another if the suffixes share
    ``LENGTH - i`` bytes and the ``i`` bytes before them agree too. All strings
    found for one anchor overlap there, so together they are one span.
    """
    near = common >= GRAM
    paired = np.flatnonzero(near | np.append(near[1:], False))
    run = np.cumsum(~near)[paired]
    order = np.lexsort((position[paired], doc[paired]))  # first comes the earliest
    far, near_end = np.full(len(paired), -1), np.full(len(paired), -1)
    left = mix(run.astype(np.uint64))
    for i in range(REACH + 1):
        if i:
            left = mix(left + records[paired, LENGTH + i - 1].astype(np.uint64) + np.uint64(1))
        block = np.cumsum(common < LENGTH - i)[paired].astype(np.uint64)
        fits = order[((after[paired] >= LENGTH - i) & (before[paired] >= i))[order]]
        _, first = np.unique(mix(left[fits]) ^ block[fits], return_index=True)
        again = np.ones(len(fits), bool)
        again[first] = False
        again = fits[again]
        far[again] = i
        near_end[again] = np.where(near_end[again] < 0, i, near_end[again])
    hit = np.flatnonzero(far >= 0)
    rows = paired[hit]
    return rows, position[rows] - far[hit], position[rows] - near_end[hit] + LENGTH


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part; rows come sorted by part."""

    def spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int64)), pa.array(end.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["of", "start", "end"])

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        decoded, runs = [], []
        for _, count, common, rest, doc, position, after, before in rows:
            common = _unpacked(common, np.uint8, count)
            rest = _unpacked(rest, np.uint8, count * WIDTH - int(common.sum(dtype=np.int64)))
            new = np.arange(WIDTH) >= common[:, None]
            source = np.maximum.accumulate(np.where(new, np.arange(len(common))[:, None], 0), axis=0)
            records = np.zeros(new.shape, np.uint8)
            records[new] = rest
            records = np.take_along_axis(records, source, 0)
            decoded.append((records, _unpacked(doc, np.int64, count), _unpacked(position, np.int32, count),
                            _unpacked(after, np.uint8, count), _unpacked(before, np.uint8, count)))
            joined = records.tobytes()
            runs.append(([joined[i : i + WIDTH] for i in range(0, len(joined), WIDTH)], common.tolist()))
        of_run, of_place, common = merge_runs(runs)
        starts = np.cumsum([0, *[len(r[0]) for r in runs]])
        order = starts[np.array(of_run)] + np.array(of_place)
        records, doc, position, after, before = (np.concatenate(c)[order] for c in zip(*decoded, strict=True))
        position = position.astype(np.int64)
        hit, start, end = repeated_spans(records, np.array(common), doc, position, after, before)
        return spans(doc[hit], start, end)

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] < 0:
                _, count, _, _, doc, position, after, before = row
                doc, position = _unpacked(doc, np.int64, count), _unpacked(position, np.int32, count).astype(np.int64)
                yield spans(doc, position - _unpacked(before, np.uint8, count), position + _unpacked(after, np.uint8, count))
                continue
            if held and held[0][0] != row[0]:
                yield solve(held)
                held = []
            held.append(row)
    if held:
        yield solve(held)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text."""
    for batch in (b.slice(start, 1_000) for b in batches for start in range(0, len(b), 1_000)):
        out = []
        for text, starts, ends in zip(batch.column(1).cast(pa.binary()).to_pylist(), *(batch.column(i).to_pylist() for i in (2, 3)), strict=True):
            text, kept, last, runs = text or b"", [], 0, 0
            for start, end in zip(starts or [], ends or [], strict=True):
                kept.append(text[last:start])
                last, runs = end, runs + 1
            rest = b"".join([*kept, text[last:]])
            out.append((len(text), len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
        columns = list(zip(*out, strict=True)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"],
        )


def _joined_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join touching and overlapping spans of each document, given as parallel lists."""
    for batch in batches:
        starts, ends = [], []
        for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            a, b = np.array(a), np.array(b)
            order = np.argsort(a, kind="stable")
            a, b = a[order], np.maximum.accumulate(b[order])
            new = np.append(True, a[1:] > b[:-1])
            starts.append(a[new])
            ends.append(b[np.append(new[1:], True)])
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, lists), pa.array(ends, lists)], ["of", "starts", "ends"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same one;
    overlapping strings count, and matches never cross documents. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    kept_bytes, which may no longer be valid UTF-8. Null texts count as empty.
    Rows without ``doc_id`` come first; rows that repeat one follow in text order.
    """
    rows = with_text_ids(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    texts = rows.select(F.col(TEXT_ID).alias("doc_id"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    table = repeated_cells(texts, _gram_hashes, FILTER_BITS)
    parts = 8 + size // PART_BYTES
    runs = texts.mapInArrow(_runs(table, parts), RUN_SCHEMA)
    # Spans that are known already have no part to meet in, so any partition may take them.
    spread = F.when(F.col("part") < 0, F.xxhash64("doc")).otherwise(F.col("part"))
    # Partitions grow in number with the text, so that a task's share does not.
    partitions = max(parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Each part has a partition of its own, so no task is dealt several by chance.
    merged = runs.repartitionById(partitions, F.pmod(spread, F.lit(partitions)).cast("int")).sortWithinPartitions("part")
    spans = merged.mapInArrow(_merge, "of long, start long, end long")
    by_text = (
        spans.groupBy("of").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select("of", "spans.start", "spans.end")
        .mapInArrow(_joined_spans, "of long, starts array<long>, ends array<long>")
    )
    joined = rows.join(stored(by_text, "repeated_spans"), F.col(TEXT_ID) == F.col("of"), "left")
    return joined.select("doc_id", "text", "starts", "ends").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document in ``folder`` without its repeated passages."""
    return remove_repeats(read_documents(spark, folder)).drop("kept_bytes")
