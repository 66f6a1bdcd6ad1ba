"""Top-k and ordered-limit operators.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only those k x tasks rows meet in the final merge, so
no full sort or shuffle of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from wardstat.operators.numbering import number_small


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k in ``name``."""
    return number_small(df.orderBy(*order).limit(k), order, name)


def first_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row by ``order`` (no row when ``df`` is empty)."""
    return df.orderBy(*order).limit(1)
