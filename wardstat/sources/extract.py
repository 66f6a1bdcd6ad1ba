"""Readers for the delivered survey extract.

Every survey field is read as text by column name; typing happens later in
one projection (see ``wardstat.plans.cleaning``). Extract order is carried by
the ``received_at``, ``source_file`` and ``record_no`` columns, so "first"
never depends on partitioning or task scheduling.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.numbering import number_rows
from wardstat.schema import CSV_HEADERS, FILE_COLUMNS, SURVEY_COLUMNS

# Headers that every delivered file has; footnotes may be missing.
REQUIRED_HEADERS = [h for h in CSV_HEADERS if not h.endswith("Footnote")]


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_raw_extract(df: DataFrame) -> DataFrame:
    """Select the extract columns by name, every survey field as text."""
    return df.select(
        F.col("source_file").cast("string").alias("source_file"),
        F.col("record_no").cast("long").alias("record_no"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        *[F.col(c).cast("string").alias(c) for c in SURVEY_COLUMNS],
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet extract (a file or a folder of files)."""
    return as_raw_extract(spark.read.parquet(path))


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``survey_extract`` table of a folder of tables."""
    return read_extract(spark, table_path(folder, "survey_extract"))


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` by their header: the column names, in order."""
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("position"))
    first = lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "position").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.collect():
        names = tuple(next(csv.reader([row.header.lstrip("\ufeff").rstrip("\r")])))
        found.setdefault(names, []).append(row.file)
    return found


def read_extract_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read delivered CSV files by column name, whatever order each file has.

    Files with the same header are read together. A file that lacks one of the
    headers in ``REQUIRED_HEADERS`` raises ``ValueError``; other missing columns
    are null, and unknown ones are left out. Quoted fields may hold line breaks,
    so by default each file is read whole by one task (multi-line CSV cannot be
    split). ``record_no`` is the record's position in its file and
    ``received_at`` the file's modification time. Pass ``multi_line=False`` only
    for files known to have no embedded line breaks; they are then split across
    tasks.
    """
    parts = []
    for names, files in _headers(spark, path).items():
        missing = [h for h in REQUIRED_HEADERS if h not in names]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        raw = (
            spark.read.schema(", ".join(f"`{name}` string" for name in names))
            .option("header", True)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(files)
        )
        column = {name: F.col(f"`{h}`") for h, name in CSV_HEADERS.items() if h in names}
        parts.append(
            raw.select(
                *[column.get(name, F.lit(None).cast("string")).alias(name) for name in SURVEY_COLUMNS],
                F.col("_metadata.file_name").alias("source_file"),
                F.col("_metadata.file_modification_time").alias("received_at"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_read_pos"),
            )
        )
    if not parts:
        raise ValueError(f"no CSV file with a header at {path}")
    renamed = reduce(DataFrame.unionByName, parts)
    # A split's records follow those of earlier splits of the same file, and
    # within a split the read position grows; number per file from per-split
    # offsets so a large file is not funnelled through one task.
    numbered = number_rows(
        renamed,
        ["source_file", "_block"],
        [F.col("_block").asc()],
        [F.col("_read_pos").asc()],
        name="record_no",
        restart_cols=["source_file"],
    )
    return numbered.select(*FILE_COLUMNS, *SURVEY_COLUMNS)
