"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.tables import stored


def _to_smallest(links: DataFrame, keep: Column) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a")
    return moved.where(keep).select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two columns of node ids, ``a`` and ``b``. Every round replaces
    the links by shorter ones towards the smallest known node, first among larger
    neighbours and then among smaller ones, until each node of a component
    links straight to its smallest. Rounds grow with the logarithm of the
    component's size, links never multiply, and no group is gathered in memory.
    """
    current, before = stored(links.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a")).where("a != b").distinct()
        downward = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current = stored(_to_smallest(downward, F.lit(True)).where("a != b").distinct(), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
