"""Generic operators against brute-force answers, whatever the partitioning."""

import random

from pyspark.sql import functions as F

from wardstat.operators import first_non_null, first_row, hierarchy_rollup, histogram, number_in_order, number_rows, top_k


def test_number_rows_matches_a_global_sort(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([1.5, 2.0, 3.0, None]), rnd.randrange(50), f"k{i}") for i in range(400)]
    df = spark.createDataFrame(data, "b double, c int, k string")
    for parts in (1, 7):
        numbered = number_rows(
            df.repartition(parts),
            ["b"],
            [F.col("b").desc_nulls_last()],
            [F.col("c").asc(), F.col("k").asc()],
        )
        got = sorted(numbered.collect(), key=lambda r: r.position)
        assert [r.position for r in got] == list(range(1, len(data) + 1))
        want = sorted(data, key=lambda t: (t[0] is None, -(t[0] or 0), t[1], t[2]))
        assert [(r.b, r.c, r.k) for r in got] == want


def test_number_in_order_spreads_rows_that_share_their_first_column(spark):
    data = [("same", i * 7919 % 4001) for i in range(4000)]
    df = spark.createDataFrame(data, "a string, b int").repartition(5)
    numbered = number_in_order(df, [F.col("a").desc(), F.col("b").asc()])
    assert [(r.position, r.b) for r in numbered.orderBy("position").collect()] == [
        (i + 1, b) for i, b in enumerate(sorted(b for _, b in data))
    ]
    window = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(window) > 3 and max(r["count"] for r in window) < 2000


def test_first_non_null_and_first_row_differ_on_nulls(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 7, 2), ("k", 9, 3), (None, 5, 4)], "key string, v int, o int")
    order = F.struct("o")
    firsts = {r.key: r.v for r in df.groupBy("key").agg(first_non_null(F.col("v"), order).alias("v")).collect()}
    assert firsts == {"k": 7, None: 5}
    rows = {r.key: r.v for r in first_row(df.repartition(3), ["key"], ["v"], order).collect()}
    assert rows == {"k": None, None: 5}


def test_top_k_cuts_ties_by_order(spark):
    df = spark.createDataFrame([(1, "b"), (3, "a"), (3, "c"), (2, "d")], "v int, k string")
    got = top_k(df, [F.col("v").desc(), F.col("k").asc()], 2, "rank").collect()
    assert [(r.rank, r.k) for r in got] == [(1, "a"), (2, "c")]


def test_histogram_bins_and_bounds(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (100.0,), (None,), (150.0,)], "x double")
    got = {r.bin: r["count"] for r in histogram(df, "x", 20, F.lit(0.0), F.lit(100.0)).collect()}
    assert got == {1: 1, 2: 1, 20: 1}
    same = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = histogram(same, "x", 20, F.lit(5.0), F.lit(5.0)).collect()
    assert [(r.bin, r["count"], r.bin_lo, r.bin_hi) for r in rows] == [(1, 2, 5.0, 5.0)]


def test_hierarchy_rollup_weights_by_size(spark):
    df = spark.createDataFrame([("C", "X", "h1", 2.0), ("C", "X", "h2", 4.0), ("C", "Y", "h3", 0.0)], "a string, b string, c string, s double")
    nodes = {(r.level, r.b, r.c): (r.size_sum, r.weighted) for r in hierarchy_rollup(df, ["a", "b", "c"], "s", ["top", "mid", "leaf"]).collect()}
    assert nodes[("mid", "X", None)] == (6.0, 20.0 / 6.0)
    assert nodes[("top", None, None)] == (6.0, 20.0 / 6.0)
    assert nodes[("mid", "Y", None)] == (0.0, None)
    assert nodes[("leaf", "X", "h1")] == (2.0, 2.0)
    assert len(nodes) == 6
