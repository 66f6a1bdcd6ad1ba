"""Column expressions that turn raw extract text into typed values.

Everything here is a built-in Spark expression, so cleaning stays inside
whole-stage code generation and runs on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in a delivered extract, matched exactly
# (the usual CSV missing-value markers plus the source's own 'Not Applicable').
NULL_TOKENS = [
    "",
    "Not Applicable",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Unicode white space as one regex class (Java and RE2 syntax alike):
# ASCII controls \t \n \v \f \r, space, NEL, no-break space, Ogham space,
# the U+2000..U+200A spaces, line and paragraph separators, narrow no-break,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A finite decimal number with optional sign, fraction and exponent,
# surrounded by optional white space; group 1 is the number itself.
NUMBER_PATTERN = (
    rf"^{WHITE_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WHITE_SPACE}*\z"
)

US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_null_token(c: Column) -> Column:
    """True when the cell is null or one of the missing-value tokens."""
    return c.isNull() | c.isin(NULL_TOKENS)


def null_tokens(c: Column) -> Column:
    """The cell, or null when it is a missing-value token."""
    return F.when(~c.isin(NULL_TOKENS), c)


def parse_number(c: Column) -> Column:
    """Parse text as a finite double; anything else (junk, inf, NaN) is null.

    No number starts with a letter, so words, which fill most cells of some
    columns, never reach the pattern. The cast runs only on text the pattern
    accepts: casting junk would go through Java's exception path, which is far
    slower than the match.
    """
    is_number = ((c < "A") | (c > "z~")) & c.rlike(NUMBER_PATTERN)
    value = F.when(is_number, F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_date(c: Column) -> Column:
    """Parse 'M/d/yyyy' or 'yyyy-MM-dd' text naming a real day; else null.

    Matched text is cast, which is faster than a date format.
    """
    us = F.concat(F.substring_index(c, "/", -1), F.lit("-"), F.replace(F.substring_index(c, "/", 2), F.lit("/"), F.lit("-")))
    return F.when(c.rlike(US_DATE_PATTERN), us.try_cast("date")).when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_unparsed_number(c: Column) -> Column:
    """A present, non-token cell that does not parse as a number."""
    return ~is_null_token(c) & parse_number(c).isNull()


def is_unparsed_date(c: Column) -> Column:
    """A present, non-token cell that does not parse as a date."""
    return ~is_null_token(c) & parse_date(c).isNull()
