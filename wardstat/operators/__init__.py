"""Reusable DataFrame operators; they take column names and know nothing of surveys."""

from wardstat.operators.firsts import (
    earliest_by,
    first_non_null,
    first_non_null_by,
    first_row,
    first_row_by,
    order_struct,
)
from wardstat.operators.joins import broadcast_if_at_most, sized_side
from wardstat.operators.numbering import number_in_order, number_rows, number_small
from wardstat.operators.ranking import first_by, top_k
from wardstat.operators.stats import hierarchy_rollup, histogram

__all__ = [
    "broadcast_if_at_most",
    "sized_side",
    "earliest_by",
    "first_by",
    "first_non_null",
    "first_non_null_by",
    "first_row",
    "first_row_by",
    "hierarchy_rollup",
    "histogram",
    "number_in_order",
    "number_rows",
    "number_small",
    "order_struct",
    "top_k",
]
