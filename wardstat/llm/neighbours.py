"""Approximate nearest neighbours by collision counting on sorted projections.

Vectors are projected on random lines, and each projection is kept as one
sorted array. A query opens a window around its own projection in every array
and counts how often it meets each vector there; windows that widen step by
step serve all radii (virtual rehashing). A vector is met in half of the arrays
once the windows are about two thirds as wide as its distance. So vectors reach
that threshold nearly in the order of their distance, and only those that do
are verified. A search ends when the windows have passed the width at which the
k-th best vector found was due, and a little more to allow for chance.

Vectors are dealt into blocks of bounded size, each with its own index. Queries
visit every block, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.tables import stored

LINES = 256
# Arrays in which a vector must be met before it is verified.
THRESHOLD = LINES // 2
# Half of all normal deviates lie within 0.6745; windows this wide, as a share of its distance, meet a vector that often.
REACH = 0.6745 * 1.08
WIDEN = 1.3
VECTOR_BLOCK = 4_096
QUERY_BLOCK = 16_384


class ProjectionIndex:
    """Sorted projections of one block of vectors (one row each, 64-bit floats)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.lines = np.random.default_rng(5).standard_normal((vectors.shape[1], LINES))
        found = (self.vectors @ self.lines).T
        places = np.argsort(found, axis=1)
        self.order = places.astype(np.uint16).ravel()  # a block has fewer vectors than 65,536
        self.low, self.high = found.min(axis=1), found.max(axis=1)
        self.spread = float(found.std()) or 1.0
        # One array after the other, shifted so that a single search serves all of them.
        self.shift = np.arange(LINES) * (float((self.high - self.low).max()) + 1) - self.low
        self.values = (np.take_along_axis(found, places, axis=1) + self.shift[:, None]).ravel()
        self.verified = 0

    def _edges(self, centre: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """Where each array's window begins and ends."""
        start = np.searchsorted(self.values, np.clip(centre - width, self.low, self.high) + self.shift)
        end = np.searchsorted(self.values, np.clip(centre + width, self.low, self.high) + self.shift, "right")
        # A window beside its whole array is empty.
        return np.where(centre - width > self.high, end, start), np.where(centre + width < self.low, start, end)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found, without ``own``; ties to smaller ids."""
        centre, width = query @ self.lines, 0.3 * self.spread
        met, distances = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), np.nan)
        start, end = self._edges(centre, width)
        new_from, new_to = start, end
        while True:
            entries = np.concatenate([self.order[a:b] for a, b in zip(new_from.tolist(), new_to.tolist(), strict=True)])
            met += np.bincount(entries, minlength=len(met))
            new = np.flatnonzero((met >= THRESHOLD) & np.isnan(distances))
            distances[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(1))
            self.verified += len(new)
            found = np.flatnonzero(~np.isnan(distances) & (self.ids != own))
            best = found[np.argsort(distances[found], kind="stable")[:k]]
            due = REACH * distances[best[-1]] if len(best) == k else np.inf
            if width >= due or (end - start).sum() == len(self.order):
                return self.ids[best], distances[best]
            width = min(width * WIDEN, due)
            wider_start, wider_end = self._edges(centre, width)
            # Only what the wider windows add is counted.
            new_from, new_to = np.concatenate([wider_start, end]), np.concatenate([start, wider_end])
            start, end = wider_start, wider_end


def usable(vector: Column) -> Column:
    """Whether a vector is not null, holds no null or non-finite component, and is not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one row for each id: of vectors that repeat an id, the smallest."""
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    if len(ids) < len(table):
        order = np.lexsort(vectors.T[::-1])
        first = order[np.unique(table.column("vec_id").to_numpy()[order], return_index=True)[1]]
    return ids, vectors[first]


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows found for each row that ``queries`` selects.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers).
    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance.
    Unusable vectors (see ``usable``) take no part, and vectors are compared
    only with those of the same length. Every row is indexed; a repeated
    ``vec_id`` counts once.
    """
    rows = stored(
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
            F.size("embedding").alias("length"), F.coalesce(queries, F.lit(False)).alias("is_query"),
        ),
        "vectors",
    )
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    parts, asks = -(-counts.n // VECTOR_BLOCK) or 1, -(-counts.q // QUERY_BLOCK) or 1
    spread = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.withColumn("part", F.pmod(spread, F.lit(parts)).cast("int")).withColumn("ask", every(asks))
    asked = rows.where("is_query").withColumn("ask", F.pmod(spread, F.lit(asks)).cast("int")).withColumn("part", every(parts))

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(questions):
            index = ProjectionIndex(*_matrix(block))
            for own, query in zip(*_matrix(questions), strict=True):
                ids, distances = index.search(own, query, k)
                out.append((np.full(len(ids), own), ids, distances))
        return pa.table({name: np.concatenate([o[i] for o in out]) for i, name in enumerate(("query_id", "vec_id", "score"))})

    keys = ["length", "part", "ask"]
    found = (
        indexed.select(*keys, "vec_id", "vector").groupBy(*keys)
        .cogroup(asked.select(*keys, "vec_id", "vector").groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth row of ``embeddings``."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
