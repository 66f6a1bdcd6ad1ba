"""Column expressions used by the jobs: parsing, text cleaning and numerics."""

from wardstat.functions.numeric import digit_id_order, pearson, round_half_even
from wardstat.functions.parsing import (
    NULL_TOKENS,
    is_null_token,
    is_unparsed_date,
    is_unparsed_number,
    null_tokens,
    parse_date,
    parse_number,
)
from wardstat.functions.text import care_dimension, strip, title_case

__all__ = [
    "NULL_TOKENS",
    "care_dimension",
    "digit_id_order",
    "is_null_token",
    "is_unparsed_date",
    "is_unparsed_number",
    "null_tokens",
    "parse_date",
    "parse_number",
    "pearson",
    "round_half_even",
    "strip",
    "title_case",
]
