"""The neighbour index finds most true neighbours and verifies few other vectors."""

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import data_dir
from wardstat.llm.neighbours import ProjectionIndex, nearest


def test_recall_and_share_of_verified_vectors(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding.to_numpy()).astype(float)
    index = ProjectionIndex(ids, vectors)
    queries = np.flatnonzero(ids % 50 == 0)
    hits = 0
    for q in queries:
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits += len(set(ids[np.lexsort((ids, distance))[:10]]) & set(index.search(ids[q], vectors[q], 10)[0]))
    assert hits >= 0.9 * 10 * len(queries)
    assert index.verified < 0.2 * len(ids) * len(queries)


def test_empty_tables_and_clashing_columns(spark):
    schema = "vec_id long, embedding array<double>, vector int, part int, ask int, score string, rank int"
    rows = [(i, [float(i), 1.0], 0, 0, 0, "", 0) for i in range(30)]
    found = nearest(spark.createDataFrame(rows, schema), F.col("vec_id") == 7, 3).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 6, 1.0), (2, 8, 1.0), (3, 5, 2.0)]
    assert nearest(spark.createDataFrame([], schema), F.col("vec_id") == 7).collect() == []
    assert nearest(spark.createDataFrame(rows, schema), F.lit(False)).collect() == []
