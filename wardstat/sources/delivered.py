"""Delivered CSV files that arrive as rows of a table, one whole file in a text column.

Files are split into records and fields by built-in regular expressions that
follow quotes, so a file's text never leaves the executors' JVM. Each file's
header says where its columns are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.schema import FILE_COLUMNS, LANDED_COLUMNS, SURVEY_COLUMNS
from wardstat.sources.extract import table_path

# A quoted field ends at a quote that no other quote follows. All repeats are
# possessive: they never give text back, so long fields need no stack.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+)?+|[^",\n][^,\n]*+)?+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"
_QUOTED = r'^"((?:[^"]++|"")*+)'

NEEDED = [c for c in LANDED_COLUMNS if c not in FILE_COLUMNS]


class MissingHeaderError(ValueError):
    """Raised when a delivered file lacks a column; nothing was landed."""

    def __init__(self, missing: list[tuple[str, list[str]]]):
        self.missing = missing
        super().__init__("; ".join(f"{file} lacks the columns {', '.join(names)}" for file, names in missing))


def _value(field: Column) -> Column:
    """The text that a field stands for: without its quotes, doubled quotes once."""
    inside = F.regexp_extract(field, _QUOTED, 1)
    rest = F.substring(field, F.char_length(inside) + 3, F.char_length(field))
    return F.when(field.startswith('"'), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def _fields(record: Column) -> Column:
    """The values of one record. A leading comma gives every field the same form."""
    whole = F.concat(F.lit(","), F.regexp_replace(record, r"\r?\n\z", ""))
    return F.transform(F.regexp_extract_all(whole, F.lit(f",({_FIELD})"), F.lit(1)), _value)


def column_name(header: Column) -> Column:
    """The column that a delivered header stands for: 'ZIP Code' is zip_code."""
    name = F.regexp_replace(F.lower(header), " ", "_")
    for long, short in {
        "patient_survey_star_rating": "star_rating",
        "number_of_completed_surveys": "completed_surveys",
        "survey_response_rate_percent": "response_rate",
    }.items():
        name = F.when(name.isin(long, f"{long}_footnote"), F.replace(name, F.lit(long), F.lit(short))).otherwise(name)
    return name


def _names(record: Column) -> Column:
    return F.transform(_fields(F.regexp_replace(record, "^\ufeff", "")), column_name)


def check_headers(files: DataFrame) -> None:
    """Raise ``MissingHeaderError`` if any file lacks a column of the landed table.

    The message names up to 20 such files.
    """
    names = _names(F.coalesce(F.regexp_extract("content", _RECORD, 0), F.lit("")))
    lacking = F.array_except(F.array(*[F.lit(c) for c in NEEDED]), names)
    found = files.select("source_file", lacking.alias("missing")).where(F.size("missing") > 0).orderBy("source_file").limit(20).collect()
    if found:
        raise MissingHeaderError([(r.source_file, r.missing) for r in found])


def delivered_rows(files: DataFrame) -> DataFrame:
    """The records of ``files`` (source_file, received_at, content) as raw extract rows.

    ``record_no`` counts a file's records from 1. Blank lines are no records. A
    record with too few fields has nulls in the last ones; unknown columns are
    left out, and a missing footnote column is null. Files are dealt out evenly
    first, since a few Parquet blocks may hold them all.
    """
    records = F.filter(F.regexp_extract_all("content", F.lit(_RECORD), F.lit(0)), lambda r: ~r.isin("", "\n", "\r\n"))
    split = files.repartition("source_file").select("source_file", "received_at", records.alias("records"))
    names = split.select("*", _names(F.get("records", F.lit(0))).alias("names"))
    places = F.struct(*[F.array_position("names", c).cast("int").alias(c) for c in SURVEY_COLUMNS])
    rows = names.select("source_file", "received_at", places.alias("at"), F.posexplode("records").alias("record_no", "record")).where("record_no > 0")
    values = rows.select("source_file", "record_no", "received_at", "at", _fields(F.col("record")).alias("fields"))
    return values.select(
        "source_file", F.col("record_no").cast("long").alias("record_no"), "received_at",
        *[F.get("fields", F.col("at")[c] - 1).alias(c) for c in SURVEY_COLUMNS],
    )


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``delivered_csv`` table of a folder of tables: one row per file."""
    return spark.read.parquet(table_path(folder, "delivered_csv"))
