"""Near-duplicate documents, found by SetSketch registers and confirmed on full shingle sets.

A document is its set of word shingles. Each register of its sketch holds the
smallest of many exponential draws, one per shingle, on a logarithmic scale cut
off at both ends. Registers of two sets agree about as often as the sets
overlap, and registers of a union are the element-wise maxima, so sketches of
parts can be merged.

Documents with the same shingle set are one class from the start. Bands of
registers propose pairs of classes, the likelihood of all registers discards
hopeless pairs, and the others are compared on their full sets. To avoid all
pairs of a large group, each document is first compared with the most promising
of a few centres, which joins most of the group. Within each band, the sketches
of documents left outside its largest part are then compared with all others.
Only parts with a promising pair between them form a group in which full sets
are compared, so chance meetings in bands don't chain unrelated documents.
Both comparisons index the documents outside the largest part in blocks, and the
others stream past them in tiles, so that a large group spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.components import components
from wardstat.llm.tables import TEXT_ID, join_groups, read_documents, stored, with_text_ids
from wardstat.llm.text_bytes import mix, shingles, slices

REGISTERS = 128
# Registers per band: with 32 bands of 4, a pair of similarity 0.8 is missed once in 20 million.
BAND = 4
# Register values are logarithms to this base, from 0 to LAST.
BASE = 1.02
LAST = 2_000
# Draws of a set of this many shingles centre on the middle of the scale.
RATE = 1e-9
# Documents that one task indexes when it compares them with the rest of their group.
BLOCK = 256
# Documents that one task compares with a block.
TILE = 4_096
# Sketches compared with a block at once.
ROWS = 32
# A pair is discarded if its registers are exp(12) times likelier at another, smaller similarity.
LEAST_LOG_RATIO = -12.0

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each non-empty shingle set, one row per set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    least = np.empty((REGISTERS, len(sets)), np.uint64)
    for i, seed in enumerate(_SEEDS):
        least[i] = np.minimum.reduceat((joined ^ (joined >> np.uint64(29)) ^ seed) * seed, starts)
    draws = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(draws) / np.log(BASE)) + LAST // 2, 0, LAST).astype(np.uint16)


def log_ratio(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: float) -> np.ndarray:
    """How much less likely registers ``a`` and ``b`` are at ``similarity`` than at their best one below.

    ``n`` and ``m`` are the sizes of the two sets. The counts of larger, smaller
    and equal registers together have a known likelihood for every similarity.
    Zero if no smaller similarity explains them better.
    """
    counts = np.stack([(a > b).sum(1), (a < b).sum(1), (a == b).sum(1)])
    u, v = n / (n + m), m / (n + m)

    def likelihood(jaccard: float) -> np.ndarray:
        # Similarity is bounded by the ratio of the sizes.
        j = np.minimum(jaccard, np.minimum(u, v) / np.maximum(u, v))
        share = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
        more, less = share(u - v * j), share(v - u * j)
        return (counts * np.log(np.maximum(np.stack([more, less, 1 - more - less]), 1e-12))).sum(0)

    best = np.max([likelihood(j) for j in np.linspace(0.02, similarity, 40)], axis=0)
    return likelihood(similarity) - best


def _sketches(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            sets = shingles(data, offsets, words)
            full = [i for i, s in enumerate(sets) if len(s)]
            found = registers([sets[i] for i in full]) if full else np.zeros((0, REGISTERS), np.uint16)
            keys = np.zeros((len(full), REGISTERS // BAND), np.uint64)
            for k in range(BAND):
                keys = mix(keys + found[:, k::BAND] + np.arange(1, keys.shape[1] + 1, dtype=np.uint64) * np.uint64(1 << 20))
            # Two independent sums identify a set.
            marks = [np.stack([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
            place = {i: k for k, i in enumerate(full)}
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.array([found[place[i]].tobytes() if i in place else None for i in range(len(sets))], pa.binary()),
                    pa.array([keys[place[i]].view(np.int64) if i in place else None for i in range(len(sets))], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "mark", "sketch", "bands"],
            )

    return run


def _promising(similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b, n, m = (batch.column(i) for i in (2, 3, 4, 5))
            a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
            ratio = log_ratio(a, b, n.to_numpy().astype(float), m.to_numpy().astype(float), similarity)
            keep = pa.array(ratio > LEAST_LOG_RATIO)
            equal = pa.array((a == b).sum(1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), equal], ["a", "b", "equal"]).filter(keep)

    return run


def least_equal(similarity: float) -> int:
    """Equal registers below which a pair is hopeless: sets of ``similarity`` have fewer once in exp(24) pairs."""
    share = np.arange(1, REGISTERS) / REGISTERS
    unlikely = share * np.log(share / similarity) + (1 - share) * np.log((1 - share) / (1 - similarity))
    return 1 + int(np.sum((share < similarity) & (REGISTERS * unlikely > -2 * LEAST_LOG_RATIO)))


def _promising_parts(similarity: float):
    """Pairs of components with a promising pair of documents, from rows dealt by ``_dealt``.

    Sketches of a block are kept while those of its tile stream past. Pairs that
    earlier ones of the same batch connect already are left out.
    """
    least = least_equal(similarity) if similarity < 1 else REGISTERS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)])
            part, size = batch.column(4).to_numpy(), batch.column(5).to_numpy().astype(float)
            sketch = np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            found, waiting, towards = [], [], {}

            def end_of(node: int) -> int:
                while (after := towards.get(node, node)) != node:
                    towards[node] = towards.get(after, after)
                    node = after
                return node

            def ends_of(nodes: np.ndarray) -> np.ndarray:
                return np.array([end_of(x) for x in nodes.tolist()], np.int64)

            def judge() -> None:
                if waiting:
                    a, b, n, m, first, second = (np.concatenate(x) for x in zip(*waiting, strict=True))
                    keep = log_ratio(a, b, n, m, similarity) > LEAST_LOG_RATIO
                    for x, y in set(zip(first[keep].tolist(), second[keep].tolist(), strict=True)):
                        if (low := end_of(x)) != (high := end_of(y)):
                            towards[high] = low
                            found.append((x, y))
                    waiting.clear()

            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for start, end in pairwise([0, *changes.tolist(), len(batch)]):
                here = tuple(keys[:3, start].tolist())
                if keys[3, start] == 0:
                    rows = (sketch[start:end], size[start:end], part[start:end])
                    block = tuple(np.concatenate(x) for x in zip(block, rows, strict=True)) if here == place else rows
                    place = here
                    continue
                if here != place:
                    continue
                for low in range(start, end, ROWS):
                    some = slice(low, min(low + ROWS, end))
                    equal = np.bitwise_count(np.packbits(sketch[some, None] == block[0], axis=2).view(np.uint64)).sum(2)
                    n, m = size[some, None], block[1]
                    close = 100 * np.minimum(n, m) >= round(100 * similarity) * np.maximum(n, m)
                    apart = ends_of(part[some])[:, None] != ends_of(block[2])
                    i, j = np.nonzero((equal >= least) & close & apart)
                    if len(i):
                        i += low
                        waiting.append((sketch[i], block[0][j], size[i], block[1][j], part[i], block[2][j]))
                    if sum(len(x[0]) for x in waiting) > ROWS * BLOCK // 4:
                        judge()
            judge()
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def _dealt(members: DataFrame) -> DataFrame:
    """Deal groups out so that documents outside a group's largest component meet all of the group.

    ``members`` has group, component and doc_id. The documents outside are in one
    block each, under role 0 for each tile; all are in one tile, under role 1 for
    each block.
    """
    parts = members.groupBy("group", "component").agg(F.count("*").alias("n"))
    mains = parts.groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("blocks"),
        F.ceil(F.sum("n") / TILE).alias("tiles"),
    ).where("blocks > 0")
    placed = members.join(mains, "group")

    def one(of: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), of)

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    indexed = placed.where("component != main").withColumn("block", one("blocks")).withColumn("tile", each("tiles"))
    compared = placed.withColumn("tile", one("tiles")).withColumn("block", each("blocks"))
    columns = ["group", "block", "tile", "role", "component", "doc_id"]
    return (
        indexed.withColumn("role", F.lit(0).cast("long")).select(columns)
        .unionByName(compared.withColumn("role", F.lit(1).cast("long")).select(columns))
    )


def _in_blocks(dealt: DataFrame) -> DataFrame:
    """Bring each block and tile together, indexed documents first."""
    return dealt.repartition("group", "block", "tile").sortWithinPartitions("group", "block", "tile", "role")


def _confirm(words: int, similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        percent = round(100 * similarity)
        for rows, data, offsets in slices(batches, text=2):
            first = shingles(data, offsets, words)
            second = [s for _, d, o in slices([rows], text=3, most_bytes=1 << 40) for s in shingles(d, o, words)]
            near = []
            for s, t in zip(first, second, strict=True):
                common = len(s) + len(t) - len(np.unique(np.concatenate([s, t])))
                near.append(100 * common >= percent * (len(s) + len(t) - common))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], ["a", "b"]).filter(pa.array(near))

    return run


def _links_to_blocks(words: int, similarity: float):
    """Compare indexed documents with those that follow them under the same group, block and tile.

    Rows are sorted by these and role (0: to be indexed, 1: to be compared). One link is emitted for each indexed document and component.
    """
    percent = round(100 * similarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values, owner, block, linked = None, None, None, [], set()
        for rows, data, offsets in slices(batches, text=6):
            columns = [rows.column(i).to_pylist() for i in range(6)]
            found = []
            for *at, role, component, doc, own in zip(*columns, shingles(data, offsets, words), strict=True):
                if key != at:
                    key, values, block, linked = at, None, [], set()
                if role == 0:
                    block.append((doc, component, own))
                    continue
                if values is None:
                    values = np.concatenate([b[2] for b in block] or [np.zeros(0, np.uint64)])
                    order = np.argsort(values, kind="stable")
                    owner = np.repeat(np.arange(len(block)), [len(b[2]) for b in block])[order]
                    values, sizes = values[order], np.array([len(b[2]) for b in block])
                low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                count = high - low
                hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(owner[hits], minlength=len(block))
                for k in np.flatnonzero(100 * common >= percent * (sizes + len(own) - common)).tolist():
                    if block[k][1] != component and (k, component) not in linked:
                        linked.add((k, component))
                        found.append((doc, block[k][0]))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents whose sets of distinct ``words``-word shingles (A-Z lower-cased,
    words separated by ASCII white space) have at least the given Jaccard
    ``similarity``, in whole percent, are linked. ``component_id`` is the
    smallest ``doc_id`` that links lead to, and that document is ``kept``.
    Shorter texts have their whole word sequence as only shingle; texts without
    words link to nothing. ``docs`` needs ``doc_id`` and ``text``; other columns
    are not read. Rows that repeat a ``doc_id`` are one document with the links of
    all its texts. A row without id takes the component of equal texts, or none.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = stored(
        texts.mapInArrow(
            _sketches(words), "doc_id long, n_shingles long, mark binary, sketch binary, bands array<long>"
        ),
        "sketches",
    )
    rows = sketched.where("n_shingles > 0").select("doc_id", "n_shingles", "mark")
    classes = stored(
        rows.groupBy("mark", "n_shingles").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "classes"
    )
    leaders = classes.select(F.col("class_id").alias("doc_id"))
    known = stored(sketched.join(leaders, "doc_id", "left_semi"), "class_sketches")
    sketches = known.select("doc_id", "n_shingles", "sketch")
    banded = known.select("doc_id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(crowded, "band"), "band_members")
    candidate_texts = stored(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate_texts"
    )

    def promising(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose registers allow the wanted similarity, with the number of equal ones."""
        first = sketches.toDF("a", "n", "sketch_a")
        second = sketches.toDF("b", "m", "sketch_b")
        return (
            pairs.join(first, "a").join(second, "b").select("a", "b", "sketch_a", "sketch_b", "n", "m")
            .where(100 * F.least("n", "m") >= round(100 * similarity) * F.greatest("n", "m"))
            .mapInArrow(_promising(similarity), "a long, b long, equal int")
        )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs whose full shingle sets are similar enough."""
        first, second = candidate_texts.toDF("a", "text_a"), candidate_texts.toDF("b", "text_b")
        return (
            pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(words, similarity), "a long, b long")
        )

    # Every document and its most promising band centre.
    centres = members.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("centre"))
    pairs = (
        members.join(centres, "band").where("doc_id != centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    )
    scored = stored(promising(pairs), "scored_pairs")
    best = (
        scored.select(F.col("a").alias("node"), "a", "b", "equal")
        .unionByName(scored.select(F.col("b").alias("node"), "a", "b", "equal"))
        .groupBy("node").agg(F.max(F.struct("equal", "a", "b")).alias("best"))
    )
    links = stored(confirmed(best.select("best.a", "best.b").distinct()), "centre_links")

    # Components that share a band and have a promising pair form groups, in which nothing is left out.
    labelled = members.join(components(links), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("band").alias("group"), F.coalesce("component", "doc_id").alias("component")
    )
    labelled = stored(labelled, "labelled_members")
    near_parts = stored(
        _in_blocks(_dealt(labelled).join(sketches, "doc_id"))
        .select("group", "block", "tile", "role", "component", "n_shingles", "sketch")
        .mapInArrow(_promising_parts(similarity), "a long, b long").distinct(),
        "near_parts",
    )
    groups = components(near_parts).toDF("component", "group")
    still = stored(labelled.select("doc_id", "component").distinct().join(groups, "component"), "open_groups")
    more = (
        _in_blocks(_dealt(still).join(candidate_texts, "doc_id"))
        .select("group", "block", "tile", "role", "component", "doc_id", "text")
        .mapInArrow(_links_to_blocks(words, similarity), "a long, b long")
    )
    joined = stored(components(links.unionByName(more)), "components")

    of_class = classes.join(joined, F.col("class_id") == F.col("node"), "left").select(
        "mark", "n_shingles", "copies", F.coalesce("component", "class_id").alias("component_id")
    )
    grouped = join_groups(rows, of_class.drop("n_shingles"), "mark", "copies", rows.count())
    empty = sketched.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        grouped.select("doc_id", "n_shingles", "component_id").unionByName(empty)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The row with the smallest ``doc_id`` stays. Ids may be missing or repeated.
    """
    rows = with_text_ids(docs)
    groups = near_duplicate_groups(rows.select(F.col(TEXT_ID).alias("doc_id"), "text"), words, similarity)
    dropped = groups.where("not kept").select(F.col("doc_id").alias(TEXT_ID))
    return rows.join(dropped, TEXT_ID, "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``, on shingles of four words."""
    return near_duplicate_groups(read_documents(spark, folder), words=4)
