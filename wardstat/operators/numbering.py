"""Global row numbering without funnelling every row through one task.

A plain ``row_number().over(Window.orderBy(...))`` moves the whole input into a
single partition. The functions here cut the order into disjoint ranges, count
the rows of each, turn the small table of counts into running offsets, and
number the rows of all ranges in parallel. Position = offset + number within
the range.

``number_in_order`` samples the rows to find ranges of similar size.
``number_rows`` takes the ranges from leading columns of the order, for input
that has natural ones, such as the splits of a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which should leave no ties.

    Rows are dealt into ranges of the full order, so a value that many rows
    share is split by the columns after it. The ranges are checkpointed, which
    needs a checkpoint folder: dealt again, a row might fall into another one.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        rows.withColumn("_inside", inside).join(F.broadcast(offsets), "_range")
        .select(*df.columns, (F.col("_offset") + F.col("_inside")).cast("long").alias(name))
    )


def number_rows(
    df: DataFrame,
    bucket_cols: Sequence[str],
    bucket_order: Sequence[Column],
    within_order: Sequence[Column],
    name: str = "position",
    restart_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1..n following (bucket_order, within_order).

    ``bucket_cols`` must be the leading columns of the total order and
    ``bucket_order`` their sort expressions; ``within_order`` completes the
    order inside a bucket. With ``restart_cols`` numbering starts again at 1
    for each of their values (they must be among ``bucket_cols``). Only the
    bucket-count table (one row per distinct bucket) is ordered in a window.
    """
    keys = [F.col(c) for c in bucket_cols]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    running = (
        Window.partitionBy(*[F.col(c) for c in restart_cols])
        .orderBy(*bucket_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *keys, F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0)).alias("_offset")
    )
    inner = Window.partitionBy(*keys).orderBy(*within_order)
    numbered = df.withColumn("_in_bucket", F.row_number().over(inner))
    renamed = offsets.select(
        *[F.col(c).alias(f"_b_{c}") for c in bucket_cols], F.col("_offset")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in bucket_cols]
    joined = numbered.join(renamed, cond, "inner")
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_in_bucket")).cast("long").alias(name)
    )


def number_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n over a result known to be small (a top-k, a few measures)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
