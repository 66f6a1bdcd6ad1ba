"""Statistical operators: equal-width histograms and hierarchy rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    lo: Column,
    hi: Column,
    count_name: str = "count",
) -> DataFrame:
    """Counts per equal-width bin over [lo, hi]; ``hi`` falls in the last bin.

    ``lo`` and ``hi`` may be literals or scalar subqueries. When lo == hi
    every value in range falls in bin 1. Empty bins give no row.
    """
    x = F.col(value)
    width = hi - lo
    raw_bin = F.floor((x - lo) * F.lit(bins) / width) + F.lit(1)
    bin_no = (
        F.when(width == 0, F.lit(1))
        .when(x == hi, F.lit(bins))
        .otherwise(raw_bin)
        .cast("int")
    )
    in_range = df.where(x.isNotNull() & (x >= lo) & (x <= hi))
    counted = in_range.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * width / F.lit(bins)).cast("double").alias("bin_lo"),
        (lo + F.col("bin") * width / F.lit(bins)).cast("double").alias("bin_hi"),
        count_name,
    )


def hierarchy_rollup(
    df: DataFrame, path: Sequence[str], size: str, levels: Sequence[str]
) -> DataFrame:
    """Tree nodes along ``path`` with summed size and size-weighted mean size.

    One node per prefix of ``path`` that has rows, from the first level down
    (no grand-total node). ``levels`` names each depth. ``size_sum`` is the sum
    of ``size`` below the node and ``weighted`` is sum(size^2) / sum(size),
    null when the sum is 0.
    """
    s = F.col(size)
    total = F.sum(s)
    rolled = df.rollup(*path).agg(
        total.alias("size_sum"),
        F.sum(s * s).alias("_sq"),
        F.grouping_id().alias("_gid"),
    )
    depth_of_gid = {((1 << (len(path) - d)) - 1): d for d in range(1, len(path) + 1)}
    level = None
    for gid, depth in depth_of_gid.items():
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(levels[depth - 1])) if level is None else level.when(
            cond, F.lit(levels[depth - 1])
        )
    return rolled.where(F.col("_gid").isin(list(depth_of_gid))).select(
        level.alias("level"),
        *path,
        F.col("size_sum"),
        F.when(F.col("size_sum") != 0, F.col("_sq") / F.col("size_sum")).alias("weighted"),
    )
