"""Data-quality jobs over the raw extract: profile, quarantine, repeats, re-sends.

The profile is one pass: every per-column counter is a conditional count in a
single global aggregate (partial on each task), unpivoted afterwards. The
quarantine list unpivots only the seven parsed columns and keeps the cells
that carry text but give no value. Repeated records are verbatim copies of a
file's record; re-sent records are the same hospital, measure and period
delivered again by a later (correction) file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.parsing import (
    ISO_DATE_PATTERN,
    NULL_TOKENS,
    NUMBER_PATTERN,
    US_DATE_PATTERN,
    is_null_token,
    is_unparsed_date,
    is_unparsed_number,
)
from wardstat.operators.firsts import order_struct
from wardstat.plans.cleaning import LANDED_ROWS_SQL, clean_extract
from wardstat.schema import DATE_COLUMNS, EXTRACT_ORDER, NUMERIC_COLUMNS, SURVEY_COLUMNS
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir, write_parquet

PARSED_COLUMNS = NUMERIC_COLUMNS + DATE_COLUMNS


def _unparsed(name: str):
    c = F.col(name)
    if name in NUMERIC_COLUMNS:
        return is_unparsed_number(c)
    if name in DATE_COLUMNS:
        return is_unparsed_date(c)
    return F.lit(False)


def extract_profile(raw: DataFrame) -> DataFrame:
    """Per survey column: cells, missing cells (null or token) and unparseable cells."""
    aggs = [F.count(F.lit(1)).alias("cells")]
    for i, name in enumerate(SURVEY_COLUMNS):
        aggs.append(F.count_if(is_null_token(F.col(name))).alias(f"n{i}"))
        aggs.append(F.count_if(_unparsed(name)).alias(f"u{i}"))
    counted = raw.agg(*aggs)
    stack = ", ".join(f"'{name}', n{i}, u{i}" for i, name in enumerate(SURVEY_COLUMNS))
    return counted.selectExpr(
        "cells", f"stack({len(SURVEY_COLUMNS)}, {stack}) AS (column_name, null_cells, unparsed_cells)"
    ).select(
        "column_name",
        F.col("cells").cast("long"),
        F.col("null_cells").cast("long"),
        F.col("unparsed_cells").cast("long"),
    )


def unparsed_values(raw: DataFrame) -> DataFrame:
    """One row per cell of a parsed column that holds text but gives no value.

    Every cell is parsed once: cells that give a value are nulled, then dropped
    after unpivoting. Testing whole rows first would parse the cells of bad rows
    twice, in generated code too long for the JVM to compile.
    """
    cells = [c for name in PARSED_COLUMNS for c in (F.lit(name), F.when(_unparsed(name), F.col(name)))]
    stacked = F.stack(F.lit(len(PARSED_COLUMNS)), *cells).alias("column_name", "raw_value")
    return raw.select("source_file", "record_no", stacked).where(F.col("raw_value").isNotNull())


def repeated_records(raw: DataFrame) -> DataFrame:
    """(file, record) pairs delivered more than once, with their number of copies."""
    return (
        raw.groupBy("source_file", "record_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


RESENT_KEY = ["provider_id", "measure_id", "measure_start_date", "measure_end_date"]
RESENT_VALUES = ["completed_surveys", "response_rate", "star_rating", "answer_percent", "linear_mean_value"]


def resent_records(clean: DataFrame) -> DataFrame:
    """Hospital-measure-period records delivered by more than one file.

    Correction files re-send records of an earlier period; this lists each
    such record with its number of delivering files, the first and the latest
    delivery (extract order) and their values, and whether any value changed.
    Aggregates only, so a provider with a large share of rows is reduced on
    every task before the shuffle.
    """
    keyed = clean.where(
        F.col("provider_id").isNotNull()
        & F.col("measure_id").isNotNull()
        & F.col("measure_start_date").isNotNull()
    )
    order = order_struct(EXTRACT_ORDER)
    payload = F.struct(F.col("source_file"), *[F.col(c) for c in RESENT_VALUES])
    grouped = keyed.groupBy(*RESENT_KEY).agg(
        F.count_distinct("source_file").alias("deliveries"),
        F.min_by(payload, order).alias("_first"),
        F.max_by(payload, order).alias("_last"),
    )
    resent = grouped.where(F.col("deliveries") > 1)
    changed = None
    for c in RESENT_VALUES:
        diff = ~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))
        changed = diff if changed is None else changed | diff
    return resent.select(
        *RESENT_KEY,
        "deliveries",
        F.col("_first.source_file").alias("first_file"),
        F.col("_last.source_file").alias("latest_file"),
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in RESENT_VALUES],
        *[F.col(f"_last.{c}").alias(f"latest_{c}") for c in RESENT_VALUES],
        changed.alias("changed"),
    )


# --- jobs over a folder of tables ------------------------------------------------


def extract_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_profile(read_extract_folder(spark, folder))


def unparsed_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table under the shared work folder and read it back."""
    path = new_run_dir(spark, "unparsed_values")
    write_parquet(unparsed_values(read_extract_folder(spark, folder)), path)
    return spark.read.parquet(path)


def repeated_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_records(read_extract_folder(spark, folder))


def resent_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return resent_records(clean_extract(read_extract_folder(spark, folder)))


# --- DuckDB statements of the same results (used by the tests) ------------------

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _sql_bad(c: str) -> str:
    if c in NUMERIC_COLUMNS:
        v = f"TRY_CAST(regexp_extract({c}, '{NUMBER_PATTERN}', 1) AS DOUBLE)"
        return f"(NOT {_sql_missing(c)} AND coalesce(NOT isfinite({v}), true))"
    if c in DATE_COLUMNS:
        d = (
            f"CASE WHEN regexp_matches({c}, '{US_DATE_PATTERN}') THEN try_strptime({c}, '%m/%d/%Y') "
            f"WHEN regexp_matches({c}, '{ISO_DATE_PATTERN}') THEN try_strptime({c}, '%Y-%m-%d') END"
        )
        return f"(NOT {_sql_missing(c)} AND ({d}) IS NULL)"
    return "false"


EXTRACT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS cells, "
    f"count(*) FILTER (WHERE {_sql_missing(c)}) AS null_cells, "
    f"count(*) FILTER (WHERE {_sql_bad(c)}) AS unparsed_cells FROM survey_extract"
    for c in SURVEY_COLUMNS
)

UNPARSED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, record_no, '{c}' AS column_name, {c} AS raw_value "
    f"FROM survey_extract WHERE {_sql_bad(c)}"
    for c in PARSED_COLUMNS
)

REPEATED_RECORDS_SQL = """SELECT source_file, record_no, count(*) AS copies FROM survey_extract
GROUP BY source_file, record_no HAVING count(*) > 1"""

_RESENT_FIRST = ", ".join(f"f.{c} AS first_{c}" for c in RESENT_VALUES)
_RESENT_LAST = ", ".join(f"l.{c} AS latest_{c}" for c in RESENT_VALUES)
_RESENT_CHANGED = " OR ".join(f"f.{c} IS DISTINCT FROM l.{c}" for c in RESENT_VALUES)

RESENT_RECORDS_SQL = f"""WITH landed AS ({LANDED_ROWS_SQL}),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, measure_id, measure_start_date, measure_end_date
                               ORDER BY received_at, source_file, record_no) AS rn_first,
            row_number() OVER (PARTITION BY provider_id, measure_id, measure_start_date, measure_end_date
                               ORDER BY received_at DESC, source_file DESC, record_no DESC) AS rn_last,
            count(DISTINCT source_file) OVER (PARTITION BY provider_id, measure_id, measure_start_date, measure_end_date) AS deliveries
  FROM landed
  WHERE provider_id IS NOT NULL AND measure_id IS NOT NULL AND measure_start_date IS NOT NULL
)
SELECT f.provider_id, f.measure_id, f.measure_start_date, f.measure_end_date, f.deliveries,
       f.source_file AS first_file, l.source_file AS latest_file, {_RESENT_FIRST}, {_RESENT_LAST},
       ({_RESENT_CHANGED}) AS changed
FROM keyed f JOIN keyed l
  ON f.provider_id = l.provider_id AND f.measure_id = l.measure_id
 AND f.measure_start_date = l.measure_start_date
 AND f.measure_end_date IS NOT DISTINCT FROM l.measure_end_date
WHERE f.rn_first = 1 AND l.rn_last = 1 AND f.deliveries > 1"""
