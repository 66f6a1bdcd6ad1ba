"""Clusters of vectors around centroids, with exact integer arithmetic.

Vectors are rounded down to whole steps, so that distances, sums and means are
exact and a result does not depend on how rows are dealt to tasks. In every
round a vantage-point tree over the centroids is built and broadcast. Each
vector searches it best branch first and leaves out branches that cannot hold a
centroid as near as the best one found. Ties go to the smaller centroid number,
so branches exactly at that distance are still searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import stored

LEAF = 4
SLICE = 8_192
# Components up to this size keep squared distances within 64 bits.
LARGEST = 1 << 27
# Bounds are widened by this share, far above the rounding error of a double.
SLACK = 1e-12


class VantageTree:
    """Vantage-point tree over centroids, one row of whole numbers each.

    An inner node holds one centroid and two branches, each with the smallest
    and largest distance of its members from that centroid. A leaf holds up to
    ``LEAF`` centroids.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        # Per node: its centroids, and for each branch (node, smallest, largest distance).
        self.members: list[np.ndarray] = []
        self.branches: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.members)
        self.branches.append([])
        if len(members) <= LEAF:
            self.members.append(members)
            return node
        self.members.append(members[:1])
        distance = np.sqrt(self._squares(self.centroids[members[1:]], members[0]))
        order = np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            child = self._grow(members[1:][half])
            self.branches[node].append((child, float(distance[half[0]]), float(distance[half[-1]])))
        return node

    def _squares(self, vectors: np.ndarray, centroid: int) -> np.ndarray:
        gap = vectors - self.centroids[centroid]
        return np.einsum("ij,ij->i", gap, gap)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector."""
        found = np.full(len(vectors), len(self.centroids))
        squares = np.full(len(vectors), np.iinfo(np.int64).max)
        # Least possible distance within each node that a vector has yet to visit.
        ahead = np.full((len(vectors), len(self.members)), np.inf)
        ahead[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = np.argmin(ahead[rows], axis=1)
            open_ = ahead[rows, node] <= np.sqrt(squares[rows]) * (1 + SLACK)
            rows, node = rows[open_], node[open_]
            ahead[rows, node] = np.inf
            for at in np.unique(node):
                here = rows[node == at]
                for centroid in self.members[at]:
                    square = self._squares(vectors[here], centroid)
                    nearer = (square < squares[here]) | ((square == squares[here]) & (centroid < found[here]))
                    squares[here[nearer]], found[here[nearer]] = square[nearer], centroid
                # An inner node has one centroid: ``square`` is the distance from it.
                for child, least, most in self.branches[at]:
                    own = np.sqrt(square)
                    ahead[here, child] = np.maximum(least - own, own - most) - SLACK * (own + most)
        return found, squares


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of at most ``SLICE`` rows with the matrix of their ``components``."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            piece = batch.slice(start, SLICE)
            flat = piece.column(piece.schema.get_field_index("components")).flatten().to_numpy()
            yield piece, flat.reshape(piece.num_rows, -1).astype(np.int64)


def _sums(tree: Callable[[], VantageTree]):
    """Sums of the vectors nearest to each centroid; position -1 holds their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = tree().centroids.shape
        totals = np.zeros((k, width + 1), np.int64)
        for _, vectors in _slices(batches):
            found, _ = tree().nearest(vectors)
            order = np.argsort(found, kind="stable")
            own, first = np.unique(found[order], return_index=True)
            totals[own, 1:] += np.add.reduceat(vectors[order], first)
            totals[:, 0] += np.bincount(found, minlength=k)
        cluster, position = np.divmod(np.arange(totals.size), width + 1)
        columns = [pa.array(cluster.astype(np.int32)), pa.array((position - 1).astype(np.int32)), pa.array(totals.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "position", "total"])

    return run


def _labels(tree: Callable[[], VantageTree]):
    """Each vector's cluster and squared distance."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, vectors in _slices(batches):
            found, squares = tree().nearest(vectors)
            columns = [piece.column(0), pa.array(found.astype(np.int32)), pa.array(squares)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return run


def stepped(vector: Column, width: int, steps: int) -> Column:
    """Components in whole steps of 1/``steps``, rounded down.

    Null for vectors of another ``width``, with null or non-finite components, or
    with steps beyond ``LARGEST``, whose distances would not fit 64 bits.
    """
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / steps), F.lit(False)))
    return F.when((F.size(vector) == width) & sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("int")))


def cluster(vectors: DataFrame, order: Column, k: int = 40, rounds: int = 5, width: int = 64, steps: int = 256) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after ``rounds`` of refinement.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers); those that
    ``stepped`` makes null take no part. The first ``k`` vectors by ``order``
    (then by id and components) are the starting centroids, so that repeated or
    missing ids are in order too; with fewer vectors there are fewer. Each round
    replaces a centroid by the mean of its vectors, rounded down; one without
    vectors stays.

    Returns a row for each vector: vec_id, cluster, distance (squared, in
    steps), cluster_inertia and inertia (distances summed over the cluster and
    over all; null beyond 64 bits) and centroid_sha256, a digest of the
    centroid's comma-separated components. An empty input gives no rows.
    """
    spark = vectors.sparkSession
    ready = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), stepped(F.col("embedding"), width, steps).alias("components"), order.alias("first"))
    rows = stored(ready.where("components is not null"), "stepped_vectors")
    starts = rows.orderBy(F.col("first").asc_nulls_last(), F.col("vec_id").asc_nulls_last(), "components").limit(k)
    centroids = np.array([r.components for r in starts.select("components").collect()], np.int64).reshape(-1, width)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], schema)

    rows = rows.select("vec_id", "components")
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        sums = rows.mapInArrow(_sums(lambda tree=tree: tree.value), "cluster int, position int, total long")
        totals = sums.groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        counts = {r.cluster: int(r.total) for r in totals if r.position < 0}
        centroids = centroids.copy()
        for r in totals:
            if r.position >= 0 and counts[r.cluster]:
                centroids[r.cluster, r.position] = int(r.total) // counts[r.cluster]

    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    labelled = stored(rows.mapInArrow(_labels(lambda: tree.value), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def long(total: int) -> int | None:
        return total if total < 1 << 63 else None

    about = [
        (c, long(total), long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for c, total in inertia.items()
    ]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(clusters), "cluster").select(*[c.split()[0] for c in schema.split(", ")])


def clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of ``embeddings``, started from 40 vectors that a hash of their ids picks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return cluster(vectors, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
