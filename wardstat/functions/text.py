"""Text expressions: Unicode-aware strip, title case and care-dimension labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.functions.parsing import WHITE_SPACE

# Trailing question suffix of linear-score measures: optional white space,
# a hyphen, optional white space and the literal words, at the very end of
# the text or just before one final line break (kept as group 1).
LINEAR_SUFFIX_PATTERN = rf"{WHITE_SPACE}*-{WHITE_SPACE}*linear mean score(\n?)\z"

STRIP_PATTERN = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z"

# Runs of letters and runs of anything else; together they cover the text.
LETTER_RUNS_PATTERN = r"(\p{L}+|\P{L}+)"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUNS_PATTERN), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def care_dimension(question: Column) -> Column:
    """Care-dimension label of a linear-score question.

    Drops the trailing '- linear mean score' suffix, strips white space and
    title-cases the rest, so 'follow-up CARE - linear mean score' becomes
    'Follow-Up Care'.
    """
    return title_case(strip(F.regexp_replace(question, LINEAR_SUFFIX_PATTERN, "$1")))
