"""Cleaning jobs: land the extract as a typed flat table, build report rows.

The extract is typed in one projection: missing-value tokens become null, the
five measure columns parse to doubles, the two dates parse to dates, and all
other text stays byte-for-byte as delivered. Report rows follow the
dashboard's order of steps: rows without a survey count are dropped on the
*raw* text first, and parsing happens afterwards, so a count like
'Not Available' keeps its row with a null count (``strict`` drops those too).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.parsing import (
    ISO_DATE_PATTERN,
    NULL_TOKENS,
    NUMBER_PATTERN,
    US_DATE_PATTERN,
    is_null_token,
    null_tokens,
    parse_date,
    parse_number,
)
from wardstat.schema import (
    DATE_COLUMNS,
    FILE_COLUMNS,
    LANDED_COLUMNS,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
)
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir

log = logging.getLogger(__name__)


def typed_column(name: str):
    """Typed expression for one survey column of the raw extract."""
    c = F.col(name)
    if name in NUMERIC_COLUMNS:
        return parse_number(c).alias(name)
    if name in DATE_COLUMNS:
        return parse_date(c).alias(name)
    return null_tokens(c).alias(name)


def clean_extract(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the raw extract; ``keep`` lists the output columns (default: landed layout)."""
    cols = keep or LANDED_COLUMNS
    return raw.select(*[F.col(c) if c in FILE_COLUMNS else typed_column(c) for c in cols])


def report_rows(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Rows every report reads: drop missing counts on raw text, then type.

    With ``strict`` rows whose count does not parse are dropped as well,
    which is what the star path keeps.
    """
    present = raw.where(~is_null_token(F.col("completed_surveys")))
    typed = clean_extract(present, REPORT_COLUMNS)
    if strict:
        typed = typed.where(F.col("completed_surveys").isNotNull())
    return typed


@dataclass(frozen=True)
class LandingReport:
    rows_read: int
    rows_written: int
    path: str


def land_extract(raw: DataFrame, out_path: str, partition_by: list[str] | None = None) -> LandingReport:
    """Write the typed flat table as Parquet; counts come from the write itself.

    ``partition_by`` (for example ``["measure_start_date"]``) lays the table
    out in folders so later scans can prune whole reporting periods.
    """
    read_obs, written_obs = Observation(), Observation()
    counted = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    typed = clean_extract(counted).observe(written_obs, F.count(F.lit(1)).alias("rows"))
    writer = typed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_path)
    report = LandingReport(int(read_obs.get["rows"]), int(written_obs.get["rows"]), out_path)
    log.info("landed %d of %d rows at %s", report.rows_written, report.rows_read, report.path)
    return report


def land_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's extract under the shared work folder and read it back."""
    path = new_run_dir(spark, "land_extract")
    land_extract(read_extract_folder(spark, folder), path)
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def report_base_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(read_extract_folder(spark, folder))


def report_base_csv_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(read_extract_folder(spark, folder), strict=True)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used by the tests as an independent
# check. Views are named after the tables (survey_extract, loaded_* ...).


def _sql_text(name: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {name} IN ({tokens}) THEN NULL ELSE {name} END"


def _sql_number(name: str) -> str:
    value = f"TRY_CAST(regexp_extract({name}, '{NUMBER_PATTERN}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _sql_date(name: str) -> str:
    return (
        f"CASE WHEN regexp_matches({name}, '{US_DATE_PATTERN}') "
        f"THEN CAST(try_strptime({name}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_matches({name}, '{ISO_DATE_PATTERN}') "
        f"THEN CAST(try_strptime({name}, '%Y-%m-%d') AS DATE) END"
    )


def _sql_typed(name: str) -> str:
    if name in NUMERIC_COLUMNS:
        return f"{_sql_number(name)} AS {name}"
    if name in DATE_COLUMNS:
        return f"{_sql_date(name)} AS {name}"
    return f"{_sql_text(name)} AS {name}"


def _sql_select(cols: list[str]) -> str:
    return ",\n  ".join(c if c in FILE_COLUMNS else _sql_typed(c) for c in cols)


_NULL_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

LANDED_ROWS_SQL = f"SELECT\n  {_sql_select(LANDED_COLUMNS)}\nFROM survey_extract"

REPORT_ROWS_SQL = (
    f"SELECT\n  {_sql_select(REPORT_COLUMNS)}\nFROM survey_extract\n"
    f"WHERE completed_surveys IS NOT NULL AND completed_surveys NOT IN ({_NULL_TOKEN_LIST})"
)

STRICT_REPORT_ROWS_SQL = f"SELECT * FROM ({REPORT_ROWS_SQL}) r WHERE completed_surveys IS NOT NULL"


def with_report_rows(body: str, *ctes: str, strict: bool = False) -> str:
    """Prefix a query over ``report_rows`` with the CTE that builds them.

    ``ctes`` are further ``name AS (...)`` definitions placed after it.
    """
    base = STRICT_REPORT_ROWS_SQL if strict else REPORT_ROWS_SQL
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH report_rows AS (\n{base}\n){extra}\n{body}"

