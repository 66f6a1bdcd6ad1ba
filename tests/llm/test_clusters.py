"""Centroid clustering against plain rounds over all centroids (made-up vectors)."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm.clusters import VantageTree, cluster

SCHEMA = "vec_id long, embedding array<float>, cluster int, total long"


@pytest.mark.parametrize("spread", [1, 3, 500])
def test_tree_finds_the_smallest_of_the_nearest(spread):
    random = np.random.default_rng(spread)
    centroids = random.integers(-spread, spread + 1, (41, 3))
    vectors = random.integers(-spread, spread + 1, (700, 3))
    number, squares = VantageTree(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (squares == every.min(1)).all()


def test_matches_plain_rounds(spark):
    random = np.random.default_rng(1)
    vectors = np.round(random.normal(size=(400, 8)) + 3 * random.integers(0, 5, (400, 1)), 2).astype(np.float32)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0, 0), (901, [1.0], 0, 0), (902, [None] + [1.0] * 7, 0, 0), (903, [float("nan")] * 8, 0, 0), (904, [float("inf")] * 8, 0, 0), (905, [1e30] * 8, 0, 0)]
    found = {r.vec_id: r for r in cluster(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id"), k=12, rounds=3, width=8).collect()}
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    centroids = x[:12].copy()
    for step in range(4):
        every = ((x[:, None] - centroids) ** 2).sum(2)
        own, squares = every.argmin(1), every.min(1)
        for c in range(12) if step < 3 else ():
            if (own == c).any():
                centroids[c] = x[own == c].sum(0) // (own == c).sum()
    assert set(found) == set(range(400))
    for i, r in found.items():
        digest = hashlib.sha256(",".join(map(str, centroids[own[i]])).encode()).hexdigest()
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) == (own[i], squares[i], squares[own == own[i]].sum(), squares.sum(), digest)


def test_few_missing_and_repeated_rows(spark):
    rows = [(1, [0.0, 0.0], 0, 0), (1, [0.0, 0.0], 0, 0), (None, [4.0, 0.0], 0, 0), (2, [0.5, 0.0], 0, 0)]
    found = cluster(spark.createDataFrame(rows, SCHEMA), F.col("vec_id"), width=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 3, 0), (1, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert cluster(spark.createDataFrame([], SCHEMA), F.col("vec_id")).collect() == []
