"""Numeric expressions: report rounding, id ordering and correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round in double arithmetic: scale, round half to even, unscale.

    Spark's round() and bround() work on the decimal text of a double, which
    differs from the scale-and-rint rule the reports use (3.125 -> 3.12).
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def digit_id_order(c: Column) -> list[Column]:
    """Sort keys that order all-digit ids by their whole-number value.

    Ids made only of 0-9 come first, by value (length of the id without
    leading zeros, then those digits), then every other id; the caller adds
    the raw text as the final tie-break.
    """
    is_digits = c.rlike(r"^[0-9]+\z")
    trimmed = F.regexp_replace(c, r"^0+", "")
    return [
        F.when(is_digits, F.lit(0)).otherwise(F.lit(1)),
        F.when(is_digits, F.length(trimmed)),
        F.when(is_digits, trimmed),
    ]


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over complete pairs as an aggregate expression.

    Null when there are fewer than two pairs or either side is constant;
    Spark's corr() would raise on the division by zero with ANSI mode on.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
