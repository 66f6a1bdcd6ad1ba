"""Ranks, medians and histograms from the order of values, for groups of any size.

A window over a group, or an aggregate that keeps its distinct values, puts the
whole group into one task. Here equal values are counted first. The counts are
dealt into ranges of the order, summed up within each range in parallel, and
shifted by the totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_in_order(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Each distinct ``value`` of a group with its place in the group's order.

    Returns ``groups``, ``value``, rows (that have it), rows_before (with a
    smaller one) and rows_all (in the group). Rows without a value are left out;
    null groups are groups. Needs a checkpoint folder: dealt again, a value might
    fall into another range.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("rows"))
    ranges = counts.repartitionByRange(parts, *groups, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*groups, F.col("_range").alias("_r")).agg(F.sum("rows").alias("_rows")).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_r",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"), F.sum("_rows").over(group).alias("rows_all"),
    )
    smaller = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.withColumn("_inside", F.coalesce(F.sum("rows").over(smaller), F.lit(0)))
    same = [F.col("_range") == F.col("_r"), *[F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]]
    return inside.join(totals, same).select(*groups, value, "rows", (F.col("_offset") + F.col("_inside")).alias("rows_before"), "rows_all")


def exact_medians(placed: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Each group's exact median from ``values_in_order``: the mean of the middle two if their number is even."""

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("rows_before") < place) & (place <= F.col("rows_before") + F.col("rows")), F.col(value)))

    lower, upper = at(F.floor((F.col("rows_all") + 1) / 2)), at(F.floor(F.col("rows_all") / 2) + 1)
    return placed.groupBy(*groups).agg((lower / 2 + upper / 2).alias(name))


def round_bins(df: DataFrame, groups: Sequence[str], value: str, most: int = 20) -> DataFrame:
    """``df`` with the bin of each value among at most ``most`` bins with round edges.

    All bins of a group have the same width, the smallest of 0.1, 0.2, 0.5, 1, 2,
    5, 10 and so on that suffices, and start at whole multiples of it. Adds bin (1
    for the group's lowest value), bin_from (within the bin) and bin_to (beyond
    it). Edges are tenths, so each is the double nearest to its decimal value.
    """
    tenths = F.array(*[F.lit(float(step * 10**power)) for power in range(16) for step in (1, 2, 5)])

    def number(x: Column, width: Column) -> Column:
        """The multiple of ``width`` tenths at or below ``x``; division may be off by one at an edge."""
        near = F.floor(x * 10 / width)
        return near + F.when(x < near * width / 10, -1).when(x >= (near + 1) * width / 10, 1).otherwise(0)

    lo, hi = F.col("_lo"), F.col("_hi")
    fits = F.filter(tenths, lambda w: number(hi, w) - number(lo, w) < most)
    ends = df.groupBy(*groups).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")).withColumn("_width", F.get(fits, F.lit(0)))
    ends = ends.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_width", number(lo, F.col("_width")).alias("_first"))
    joined = df.join(ends, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)] or F.lit(True))
    width, at = F.col("_width"), F.col("_at")
    return joined.withColumn("_at", number(F.col(value), width)).select(
        *df.columns, (at - F.col("_first") + 1).cast("int").alias("bin"), (at * width / 10).alias("bin_from"), ((at + 1) * width / 10).alias("bin_to")
    )
