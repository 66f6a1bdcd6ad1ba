"""First-by-order operators built on aggregates, not windows.

``min_by`` is an aggregate with a partial (map-side) phase, so a key that
holds a large share of all rows is reduced on every task before the shuffle;
a ``row_number`` window would instead pull all of that key's rows into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(cols: Sequence[str], nulls_last: bool = False) -> Column:
    """A struct that sorts rows by ``cols`` ascending.

    Struct comparison puts nulls first; with ``nulls_last`` each column is
    preceded by its null flag so that nulls sort after values.
    """
    if not nulls_last:
        return F.struct(*[F.col(c) for c in cols])
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def first_non_null(value: Column, order: Column) -> Column:
    """Aggregate: the value of the earliest row (by ``order``) where it is not null."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def first_row(
    df: DataFrame, keys: Sequence[str], payload: Sequence[str], order: Column
) -> DataFrame:
    """One row per key (null keys form one group): the payload of the key's earliest row.

    Nulls in the payload are kept: this takes the first *row*, unlike
    ``first_non_null``, which skips nulls per column.
    """
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_first")
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def earliest_by(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str) -> DataFrame:
    """Distinct key tuples (nulls kept as values) with the order of their first row.

    The order is given as columns and aggregated in two levels.

    A struct-valued ``min`` cannot live in a hash-aggregation buffer, so Spark
    would sort every input partition for it. Here the fact-sized level groups
    by the keys plus all but the last order column and takes ``min`` of the
    last one (a hash aggregate over fixed-width values); only the much smaller
    result is reduced to one struct per key.
    """
    *prefix, last = order_cols
    level1 = df.groupBy(*keys, *prefix).agg(F.min(last).alias("_last"))
    fields = [F.col(c) for c in prefix] + [F.col("_last").alias(last)]
    return level1.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(name))


def first_non_null_by(
    df: DataFrame, keys: Sequence[str], value: str, order_cols: Sequence[str], name: str
) -> DataFrame:
    """Per key, ``value`` of the earliest row where it is not null, in two levels.

    As in ``earliest_by``, the fact-sized level is a hash aggregate over
    (keys, order prefix) with fixed-width buffers; the second level orders
    the few candidates per key by the full order. Keys with no value give null.
    """
    *prefix, last = order_cols
    v = F.col(value)
    level1 = df.groupBy(*keys, *prefix).agg(
        F.min_by(v, F.when(v.isNotNull(), F.col(last))).alias("_v"),
        F.min(F.when(v.isNotNull(), F.col(last))).alias("_last"),
    )
    fields = [F.col(c) for c in prefix] + [F.col("_last").alias(last)]
    order = F.when(F.col("_v").isNotNull(), F.struct(*fields))
    return level1.groupBy(*keys).agg(F.min_by(F.col("_v"), order).alias(name))


def first_row_by(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    order_cols: Sequence[str],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """``first_row`` for an order made of columns, without sorting the input.

    Each key's first position comes from ``earliest_by`` (hash aggregation);
    the rows at those positions are then picked by a join on the keys and the
    order columns. The key-sized side is broadcast when its row count allows,
    so the input is not shuffled; otherwise the join shuffles on keys *and*
    positions, which spreads a hot key over many tasks. Copies of a record
    (same position) are identical, so any one of them is kept.
    """
    from wardstat.operators.joins import BROADCAST_ROWS, sized_side

    firsts = earliest_by(df, keys, order_cols, "_first").select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.col(f"_first.{c}").alias(f"_o{i}") for i, c in enumerate(order_cols)],
    )
    side = sized_side(firsts, max_broadcast_rows or BROADCAST_ROWS)
    cond = [df[k].eqNullSafe(side[f"_k{i}"]) for i, k in enumerate(keys)]
    cond += [df[c] == side[f"_o{i}"] for i, c in enumerate(order_cols)]
    picked = df.join(side, cond, "inner").select(*keys, *payload)
    return picked.dropDuplicates(list(keys))
