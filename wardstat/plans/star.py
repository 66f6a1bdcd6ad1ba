"""Star-schema jobs: build, validate and load the five tables; read them back.

Surrogate keys number distinct combinations by their first row in extract
order. The heavy step, finding each combination's first row, is a
partial-aggregated ``min`` over the extract; numbering then runs over the
(much smaller) set of combinations, bucketed by the file each one first
appeared in, so no step funnels the extract through one task.

A refresh lands the cleaned extract once (cutting lineage, so every table is
built from the same values), stages all five tables, validates them, and only
then replaces the stored tables, dimensions before the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.firsts import (
    earliest_by,
    first_non_null,
    first_non_null_by,
    first_row_by,
    order_struct,
)
from wardstat.operators.joins import broadcast_if_at_most, sized_side
from wardstat.operators.numbering import number_in_order
from wardstat.plans.cleaning import LANDED_ROWS_SQL, clean_extract, land_extract_job
from wardstat.schema import (
    EXTRACT_ORDER,
    FLAT_STAR_COLUMNS,
    MAX_LENGTHS,
    NOT_NULL,
    STAR_SCHEMAS,
    STAR_TABLES,
)
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir, shared_dir, write_parquet
from wardstat.sources.warehouse import read_loaded_star

COUNTY_KEY = ["county_name", "state", "city", "zip_code"]
SURVEY_KEY = ["question", "answer_description", "star_rating_footnote"]

# Order of star rows when no extract order exists: provider, measure, then
# every other flat column, ascending with nulls last.
STAR_ROW_ORDER = ["provider_id", "measure_id"] + [
    c for c in FLAT_STAR_COLUMNS if c not in ("provider_id", "measure_id")
]


def extract_order() -> Column:
    return order_struct(EXTRACT_ORDER)


def first_value(rows: DataFrame, keys: list[str], value: str, order: Column | None = None) -> DataFrame:
    """Per key, the first non-null ``value``: in extract order unless ``order`` is given.

    Extract order uses the two-level hash aggregation of ``first_non_null_by``;
    any other order is a single ``min_by`` over the given ordering column.
    """
    if order is None:
        return first_non_null_by(rows, keys, value, EXTRACT_ORDER, value)
    return rows.groupBy(*keys).agg(first_non_null(F.col(value), order).alias(value))


def star_order() -> Column:
    return order_struct(STAR_ROW_ORDER, nulls_last=True)


def number_by_first_row(firsts: DataFrame, name: str) -> DataFrame:
    """Number combinations 1..n by the extract position of their first row."""
    return number_in_order(firsts, [F.col(f"_first.{c}") for c in EXTRACT_ORDER], name).drop("_first")


def dim_county(clean: DataFrame) -> DataFrame:
    """Distinct (county, state, city, ZIP) with a county name, numbered by first row."""
    firsts = earliest_by(clean.where(F.col("county_name").isNotNull()), COUNTY_KEY, EXTRACT_ORDER, "_first")
    numbered = number_by_first_row(firsts, "county_id")
    return numbered.select(
        "county_id", "county_name", "state", "city", F.col("zip_code").alias("zipcode")
    )


def dim_survey(clean: DataFrame) -> DataFrame:
    """Distinct (question, answer, star footnote), nulls kept, numbered by first row."""
    firsts = earliest_by(clean, SURVEY_KEY, EXTRACT_ORDER, "_first")
    numbered = number_by_first_row(firsts, "survey_id")
    return numbered.select(
        "survey_id",
        F.col("question").alias("survey_question"),
        F.col("answer_description").alias("survey_answer"),
        F.col("star_rating_footnote").alias("patient_survey_star_rating_footnote"),
    )


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def county_lookup(df: DataFrame, county: DataFrame) -> DataFrame:
    """Left-join the county key onto rows by (county, state, city, ZIP), nulls matching.

    ``county`` should come from ``sized_side`` (or be known small) so that the
    rows are not shuffled for the lookup.
    """
    dim = county.select(
        F.col("county_id"),
        F.col("county_name").alias("_c_name"),
        F.col("state").alias("_c_state"),
        F.col("city").alias("_c_city"),
        F.col("zipcode").alias("_c_zip"),
    )
    cond = _and(
        [
            df["county_name"].eqNullSafe(dim["_c_name"]),
            df["state"].eqNullSafe(dim["_c_state"]),
            df["city"].eqNullSafe(dim["_c_city"]),
            df["zip_code"].eqNullSafe(dim["_c_zip"]),
        ]
    )
    return df.join(dim, cond, "left").drop("_c_name", "_c_state", "_c_city", "_c_zip")


def survey_lookup(df: DataFrame, survey: DataFrame) -> DataFrame:
    """Left-join the survey key onto rows by (question, answer, footnote), nulls matching."""
    dim = survey.select(
        F.col("survey_id"),
        F.col("survey_question").alias("_s_q"),
        F.col("survey_answer").alias("_s_a"),
        F.col("patient_survey_star_rating_footnote").alias("_s_f"),
    )
    cond = _and(
        [
            df["question"].eqNullSafe(dim["_s_q"]),
            df["answer_description"].eqNullSafe(dim["_s_a"]),
            df["star_rating_footnote"].eqNullSafe(dim["_s_f"]),
        ]
    )
    return df.join(dim, cond, "left").drop("_s_q", "_s_a", "_s_f")


def dim_hospital(clean: DataFrame, county: DataFrame) -> DataFrame:
    """First row of each provider (null id is one provider), with its county key."""
    firsts = first_row_by(
        clean,
        ["provider_id"],
        ["hospital_name", "city", "location", "county_name", "state", "zip_code"],
        EXTRACT_ORDER,
    )
    keyed = county_lookup(firsts, county)
    return keyed.select(
        F.col("provider_id").alias("hospital_id"), "county_id", "hospital_name", "city", "location"
    )


def dim_measure(clean: DataFrame) -> DataFrame:
    """One row per measure with the parsed dates of its first row."""
    firsts = first_row_by(
        clean, ["measure_id"], ["measure_start_date", "measure_end_date"], EXTRACT_ORDER
    )
    return firsts.select("measure_id", "measure_start_date", "measure_end_date")


def fact_survey_response(
    clean: DataFrame, county: DataFrame, survey: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Every cleaned row with county and survey keys and values typed for the warehouse.

    Values too large for their declared type become null here; the conform
    check counts them before any load. ``extra`` columns are kept as they are.
    """
    keyed = survey_lookup(county_lookup(clean, county), survey)
    return keyed.select(
        "county_id",
        F.col("provider_id").alias("hospital_id"),
        "measure_id",
        "survey_id",
        F.round(F.col("completed_surveys"), 0).try_cast("long").alias("no_completed_surveys"),
        F.col("completed_surveys_footnote").alias("no_completed_surveys_footnote"),
        F.col("response_rate").try_cast("decimal(6,2)").alias("survey_response_rate_percent"),
        F.col("response_rate_footnote").alias("survey_response_footnote_percent"),
        F.col("linear_mean_value").try_cast("decimal(6,2)").alias("linear_mean_value"),
        F.col("answer_percent").try_cast("decimal(6,2)").alias("answer_percent"),
        F.col("star_rating").try_cast("decimal(3,1)").alias("patient_survey_star_rating"),
        *extra,
    )


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """The five star tables from cleaned extract rows.

    Every dimension is materialised and size-checked first; the fact and
    hospital lookups (and any later join back to the flat layout) then
    broadcast them when they are small.
    """
    county = sized_side(dim_county(clean))
    survey = sized_side(dim_survey(clean))
    return {
        "dim_county_details": county,
        "dim_hospital_details": sized_side(dim_hospital(clean, county)),
        "dim_measure_details": sized_side(dim_measure(clean)),
        "dim_survey_details": survey,
        "fact_survey_response": fact_survey_response(clean, county, survey),
    }


# Pre-rounding limits of the fact's decimal columns: (fact column, clean column,
# limit). They hold for the absolute value: neither sign can be stored beyond.
RANGE_LIMITS = [
    ("survey_response_rate_percent", "response_rate", 9999.995),
    ("linear_mean_value", "linear_mean_value", 9999.995),
    ("answer_percent", "answer_percent", 9999.995),
    ("patient_survey_star_rating", "star_rating", 99.95),
]


def conform_check(tables: dict[str, DataFrame], clean: DataFrame) -> DataFrame:
    """Declared not-null, length and range checks: one row per check, zeros included.

    Each table is scanned once, all of its checks computed in one aggregate.
    Range checks look at the values before rounding (the clean rows, which
    map one-to-one onto fact rows).
    """
    parts: list[DataFrame] = []
    for table in STAR_TABLES:
        checks: list[tuple[str, str, Column]] = []
        for col in NOT_NULL.get(table, []):
            checks.append((col, "not_null", F.col(col).isNull()))
        for col, limit in MAX_LENGTHS.get(table, {}).items():
            checks.append((col, "max_length", F.char_length(F.col(col)) > limit))
        if checks:
            parts.append(_count_checks(tables[table], table, checks))
    range_checks = [
        (fact_col, "out_of_range", F.abs(F.col(src)) >= F.lit(limit))
        for fact_col, src, limit in RANGE_LIMITS
    ]
    parts.append(_count_checks(clean, "fact_survey_response", range_checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_checks(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    counts = df.agg(
        *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    )
    stack = ", ".join(
        f"'{table}', '{col}', '{name}', c{i}" for i, (col, name, _) in enumerate(checks)
    )
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) AS (table_name, column_name, check_name, violations)"
    ).select(
        "table_name", "column_name", "check_name", F.col("violations").cast("long")
    )


class StarValidationError(RuntimeError):
    """Raised when built star tables break a declared limit; nothing was replaced."""

    def __init__(self, violations: list[tuple[str, str, str, int]]):
        self.violations = violations
        named = "; ".join(f"{t}.{c} {k}: {n}" for t, c, k, n in violations)
        super().__init__(f"star tables not loaded, {len(violations)} failed checks: {named}")


def create_star_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the namespace and the five typed star tables if they are absent.

    Tables are Parquet at ``location``/<table>; ``NOT NULL`` is declared here
    and enforced before loading by the conform check.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for table, schema in STAR_SCHEMAS.items():
        cols = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL")
            for f in schema.fields
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet "
            f"LOCATION '{location}/{table}'"
        )


def star_refresh(
    spark: SparkSession, raw: DataFrame, database: str, location: str, work_dir: str
) -> DataFrame:
    """Full refresh: land, build, stage, validate, then replace the five tables.

    Returns (position, table_name, row_count) in load order. Raises
    ``StarValidationError`` before replacing anything when a check fails.
    ``work_dir`` must be a shared folder; it holds the landed and staged data.
    """
    landed_path = f"{work_dir}/landed"
    clean_extract(raw).write.mode("overwrite").parquet(landed_path)
    return load_star(spark, spark.read.parquet(landed_path), database, location, work_dir)


def load_star(spark: SparkSession, clean: DataFrame, database: str, location: str, work_dir: str) -> DataFrame:
    """Build, stage, validate and replace the five tables from stored clean rows (see ``star_refresh``)."""
    staged: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{work_dir}/staged/{name}"
        counts[name] = write_parquet(df, path)
        staged[name] = spark.read.parquet(path)
        return staged[name]

    county = stage("dim_county_details", dim_county(clean))
    survey = stage("dim_survey_details", dim_survey(clean))
    county_side = broadcast_if_at_most(county, counts["dim_county_details"])
    survey_side = broadcast_if_at_most(survey, counts["dim_survey_details"])
    stage("dim_hospital_details", dim_hospital(clean, county_side))
    stage("dim_measure_details", dim_measure(clean))
    stage("fact_survey_response", fact_survey_response(clean, county_side, survey_side))

    failed = [
        (r["table_name"], r["column_name"], r["check_name"], int(r["violations"]))
        for r in conform_check(staged, clean).where(F.col("violations") > 0).collect()
    ]
    if failed:
        raise StarValidationError(failed)

    create_star_tables(spark, database, location)
    for table in STAR_TABLES:
        cols = [f.name for f in STAR_SCHEMAS[table].fields]
        staged[table].select(*cols).write.insertInto(f"{database}.{table}", overwrite=True)

    rows = [(i + 1, t, counts[t]) for i, t in enumerate(STAR_TABLES)]
    return spark.createDataFrame(rows, "position int, table_name string, row_count bigint")


def flatten_star(tables: dict[str, DataFrame]) -> DataFrame:
    """Inner-join the fact to its four dimensions into the flat report layout.

    Plain equality: null or dangling keys drop the row, and a key repeated in
    a dimension multiplies it. Each dimension is counted and broadcast when
    within the row bound, so the fact streams through without a shuffle; a
    larger one shuffle-joins, with skewed keys split by adaptive execution.
    """
    fact = tables["fact_survey_response"].alias("f")
    county = sized_side(tables["dim_county_details"], materialize=False).alias("c")
    hospital = sized_side(tables["dim_hospital_details"], materialize=False).alias("h")
    measure = sized_side(tables["dim_measure_details"], materialize=False).alias("m")
    survey = sized_side(tables["dim_survey_details"], materialize=False).alias("s")
    joined = (
        fact.join(county, F.col("f.county_id") == F.col("c.county_id"))
        .join(hospital, F.col("f.hospital_id") == F.col("h.hospital_id"))
        .join(measure, F.col("f.measure_id") == F.col("m.measure_id"))
        .join(survey, F.col("f.survey_id") == F.col("s.survey_id"))
    )
    return joined.select(
        F.col("h.hospital_id").alias("provider_id"),
        F.col("h.hospital_name").alias("hospital_name"),
        F.col("h.location").alias("address"),
        F.lit(None).cast("string").alias("phone_number"),
        F.col("h.city").alias("city"),
        F.col("c.state").alias("state"),
        F.col("c.zipcode").alias("zip_code"),
        F.col("c.county_name").alias("county_name"),
        F.col("f.measure_id").alias("measure_id"),
        F.col("s.survey_question").alias("question"),
        F.col("s.survey_answer").alias("answer_description"),
        F.col("m.measure_start_date").alias("measure_start_date"),
        F.col("m.measure_end_date").alias("measure_end_date"),
        F.col("f.answer_percent").cast("double").alias("answer_percent"),
        F.col("f.linear_mean_value").cast("double").alias("linear_mean_value"),
        F.col("f.patient_survey_star_rating").cast("double").alias("star_rating"),
        F.col("f.no_completed_surveys").cast("double").alias("completed_surveys"),
        F.col("f.survey_response_rate_percent").cast("double").alias("response_rate"),
    )


def star_report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Report rows from a star: flattened rows that carry a survey count."""
    return flatten_star(tables).where(F.col("completed_surveys").isNotNull())


def audit_keys(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """Count rows breaking the declared primary and foreign keys: eighteen checks.

    Each dimension is scanned once for its key checks; the fact is scanned once,
    left-joined to the distinct keys of each dimension, and all of its eight
    checks are counted in a single aggregate.
    """
    names = names or {t: t for t in STAR_TABLES}
    pk = {
        "dim_county_details": "county_id",
        "dim_hospital_details": "hospital_id",
        "dim_measure_details": "measure_id",
        "dim_survey_details": "survey_id",
    }
    parts: list[DataFrame] = []
    for table, key in pk.items():
        df = tables[table]
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        dup = per_key.where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
        nulls = df.agg(F.count_if(F.col(key).isNull()).alias("v"))
        parts.append(nulls.select(F.lit(names[table]).alias("table_name"), F.lit("pk_null").alias("check_name"), "v"))
        parts.append(dup.select(F.lit(names[table]).alias("table_name"), F.lit("pk_duplicate").alias("check_name"), "v"))

    def fk_checks(df: DataFrame, table: str, fks: list[tuple[str, str]]) -> DataFrame:
        probe = df
        for col, dim in fks:
            keys = tables[dim].select(F.col(pk[dim]).alias(f"_k_{col}")).distinct()
            keys = sized_side(keys.withColumn(f"_hit_{col}", F.lit(True)))
            probe = probe.join(keys, probe[col] == keys[f"_k_{col}"], "left")
        aggs = []
        for col, _ in fks:
            aggs.append(F.count_if(F.col(col).isNull()).alias(f"{col}_null"))
            aggs.append(
                F.count_if(F.col(col).isNotNull() & F.col(f"_hit_{col}").isNull()).alias(f"{col}_orphan")
            )
        counted = probe.agg(*aggs)
        names_list = [n for col, _ in fks for n in (f"{col}_null", f"{col}_orphan")]
        stack = ", ".join(f"'{n}', {n}" for n in names_list)
        return counted.selectExpr(
            f"stack({len(names_list)}, {stack}) AS (check_name, v)"
        ).select(F.lit(names[table]).alias("table_name"), "check_name", "v")

    parts.append(fk_checks(tables["dim_hospital_details"], "dim_hospital_details", [("county_id", "dim_county_details")]))
    parts.append(
        fk_checks(
            tables["fact_survey_response"],
            "fact_survey_response",
            [
                ("county_id", "dim_county_details"),
                ("hospital_id", "dim_hospital_details"),
                ("measure_id", "dim_measure_details"),
                ("survey_id", "dim_survey_details"),
            ],
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("v").cast("long").alias("violations"))


# --- jobs over a folder of tables ------------------------------------------------


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_extract(read_extract_folder(spark, folder))


def dim_county_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_county(_clean(spark, folder))


def dim_hospital_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return dim_hospital(clean, sized_side(dim_county(clean)))


def dim_measure_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_measure(_clean(spark, folder))


def dim_survey_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_survey(_clean(spark, folder))


def fact_survey_response_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return fact_survey_response(clean, sized_side(dim_county(clean)), sized_side(dim_survey(clean)))


def conform_check_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = land_extract_job(spark, folder)  # every table reads the stored rows
    return conform_check(build_star(clean), clean)


def star_refresh_job(spark: SparkSession, folder: str, database: str = "wardstat_star") -> DataFrame:
    """Refresh the star in a catalog database kept under the shared work folder."""
    location = f"{shared_dir(spark)}/wardstat/warehouse/{database}"
    return star_refresh(
        spark, read_extract_folder(spark, folder), database, location, new_run_dir(spark, "star_refresh")
    )


def flatten_star_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_star(read_loaded_star(spark, folder))


def report_base_star_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_report_rows(read_loaded_star(spark, folder))


def audit_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    from wardstat.schema import LOADED_TABLES

    return audit_keys(read_loaded_star(spark, folder), LOADED_TABLES)


def report_base_rebuilt_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows after a round trip of the extract through a rebuilt star."""
    return star_report_rows(build_star(land_extract_job(spark, folder)))


# --- DuckDB statements of the same results (used by the tests) ------------------

_ORDERED_LANDED = (
    f"landed AS ({LANDED_ROWS_SQL}),\n"
    "ordered AS (SELECT *, row_number() OVER (ORDER BY received_at, source_file, record_no) AS ord FROM landed)"
)

_COUNTY_CTE = """county AS (
  SELECT row_number() OVER (ORDER BY first_ord) AS county_id,
         county_name, state, city, zip_code AS zipcode
  FROM (SELECT county_name, state, city, zip_code, min(ord) AS first_ord
        FROM ordered WHERE county_name IS NOT NULL GROUP BY ALL) f
)"""

_SURVEY_CTE = """survey AS (
  SELECT row_number() OVER (ORDER BY first_ord) AS survey_id,
         question AS survey_question, answer_description AS survey_answer,
         star_rating_footnote AS patient_survey_star_rating_footnote
  FROM (SELECT question, answer_description, star_rating_footnote, min(ord) AS first_ord
        FROM ordered GROUP BY ALL) f
)"""

DIM_COUNTY_SQL = f"WITH {_ORDERED_LANDED},\n{_COUNTY_CTE}\nSELECT * FROM county"

DIM_SURVEY_SQL = f"WITH {_ORDERED_LANDED},\n{_SURVEY_CTE}\nSELECT * FROM survey"

_HOSPITAL_CTE = """hospital AS (
  SELECT f.provider_id AS hospital_id, c.county_id, f.hospital_name, f.city, f.location
  FROM (SELECT * FROM ordered
        QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY ord) = 1) f
  LEFT JOIN county c
    ON f.county_name IS NOT DISTINCT FROM c.county_name AND f.state IS NOT DISTINCT FROM c.state
   AND f.city IS NOT DISTINCT FROM c.city AND f.zip_code IS NOT DISTINCT FROM c.zipcode
)"""

_MEASURE_CTE = """measure AS (
  SELECT measure_id, measure_start_date, measure_end_date FROM ordered
  QUALIFY row_number() OVER (PARTITION BY measure_id ORDER BY ord) = 1
)"""

_FACT_CTE = """fact AS (
  SELECT c.county_id, l.provider_id AS hospital_id, l.measure_id, s.survey_id,
    CAST(round(l.completed_surveys) AS BIGINT) AS no_completed_surveys,
    l.completed_surveys_footnote AS no_completed_surveys_footnote,
    CASE WHEN abs(l.response_rate) < 9999.995 THEN CAST(l.response_rate AS DECIMAL(6,2)) END AS survey_response_rate_percent,
    l.response_rate_footnote AS survey_response_footnote_percent,
    CASE WHEN abs(l.linear_mean_value) < 9999.995 THEN CAST(l.linear_mean_value AS DECIMAL(6,2)) END AS linear_mean_value,
    CASE WHEN abs(l.answer_percent) < 9999.995 THEN CAST(l.answer_percent AS DECIMAL(6,2)) END AS answer_percent,
    CASE WHEN abs(l.star_rating) < 99.95 THEN CAST(l.star_rating AS DECIMAL(3,1)) END AS patient_survey_star_rating
  FROM landed l
  LEFT JOIN county c
    ON l.county_name IS NOT DISTINCT FROM c.county_name AND l.state IS NOT DISTINCT FROM c.state
   AND l.city IS NOT DISTINCT FROM c.city AND l.zip_code IS NOT DISTINCT FROM c.zipcode
  LEFT JOIN survey s
    ON l.question IS NOT DISTINCT FROM s.survey_question
   AND l.answer_description IS NOT DISTINCT FROM s.survey_answer
   AND l.star_rating_footnote IS NOT DISTINCT FROM s.patient_survey_star_rating_footnote
)"""

_BUILT = f"WITH {_ORDERED_LANDED},\n{_COUNTY_CTE},\n{_SURVEY_CTE},\n{_HOSPITAL_CTE},\n{_MEASURE_CTE},\n{_FACT_CTE}\n"

DIM_MEASURE_SQL = _BUILT + "SELECT * FROM measure"

DIM_HOSPITAL_SQL = _BUILT + "SELECT * FROM hospital"

FACT_SURVEY_RESPONSE_SQL = _BUILT + "SELECT * FROM fact"


def _sql_check(table: str, source: str, column: str, check: str, cond: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
        f"count(*) FILTER (WHERE {cond}) AS violations FROM {source}"
    )


_CHECK_SOURCES = {
    "dim_county_details": "county",
    "dim_hospital_details": "hospital",
    "dim_measure_details": "measure",
    "dim_survey_details": "survey",
    "fact_survey_response": "fact",
}

CONFORM_CHECK_SQL = _BUILT + "\nUNION ALL\n".join(
    [
        _sql_check(t, _CHECK_SOURCES[t], c, "not_null", f"{c} IS NULL")
        for t, cols in NOT_NULL.items()
        for c in cols
    ]
    + [
        _sql_check(t, _CHECK_SOURCES[t], c, "max_length", f"length({c}) > {n}")
        for t, cols in MAX_LENGTHS.items()
        for c, n in cols.items()
    ]
    + [
        _sql_check(
            "fact_survey_response", "landed", f, "out_of_range", f"abs({src}) >= {limit}"
        )
        for f, src, limit in RANGE_LIMITS
    ]
)

FLATTEN_STAR_SQL = """SELECT h.hospital_id AS provider_id, h.hospital_name, h.location AS address,
  CAST(NULL AS VARCHAR) AS phone_number, h.city, c.state, c.zipcode AS zip_code, c.county_name,
  f.measure_id, s.survey_question AS question, s.survey_answer AS answer_description,
  m.measure_start_date, m.measure_end_date,
  CAST(f.answer_percent AS DOUBLE) AS answer_percent,
  CAST(f.linear_mean_value AS DOUBLE) AS linear_mean_value,
  CAST(f.patient_survey_star_rating AS DOUBLE) AS star_rating,
  CAST(f.no_completed_surveys AS DOUBLE) AS completed_surveys,
  CAST(f.survey_response_rate_percent AS DOUBLE) AS response_rate
FROM loaded_fact f
JOIN loaded_county c ON f.county_id = c.county_id
JOIN loaded_hospital h ON f.hospital_id = h.hospital_id
JOIN loaded_measure m ON f.measure_id = m.measure_id
JOIN loaded_survey s ON f.survey_id = s.survey_id"""

STAR_REPORT_ROWS_SQL = f"SELECT * FROM ({FLATTEN_STAR_SQL}) x WHERE completed_surveys IS NOT NULL"

REPORT_BASE_REBUILT_STAR_SQL = _BUILT + (
    STAR_REPORT_ROWS_SQL.replace("loaded_fact", "fact")
    .replace("loaded_county", "county")
    .replace("loaded_hospital", "hospital")
    .replace("loaded_measure", "measure")
    .replace("loaded_survey", "survey")
)


def with_star_rows(body: str, *ctes: str) -> str:
    """Prefix a query over ``star_rows`` (report rows of the loaded star) with its CTE."""
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH star_rows AS (\n{STAR_REPORT_ROWS_SQL}\n){extra}\n{body}"


AUDIT_KEYS_SQL = """WITH
pk AS (
  SELECT 'loaded_county' AS t, CAST(county_id AS VARCHAR) AS k FROM loaded_county
  UNION ALL SELECT 'loaded_hospital', hospital_id FROM loaded_hospital
  UNION ALL SELECT 'loaded_measure', measure_id FROM loaded_measure
  UNION ALL SELECT 'loaded_survey', CAST(survey_id AS VARCHAR) FROM loaded_survey
),
pk_counts AS (SELECT t, k, count(*) AS n FROM pk WHERE k IS NOT NULL GROUP BY t, k),
tables AS (SELECT DISTINCT t FROM pk)
SELECT t AS table_name, 'pk_null' AS check_name,
       (SELECT count(*) FROM pk p WHERE p.t = tables.t AND p.k IS NULL) AS violations FROM tables
UNION ALL
SELECT t, 'pk_duplicate', (SELECT coalesce(sum(n), 0) FROM pk_counts c WHERE c.t = tables.t AND c.n > 1) FROM tables
UNION ALL
SELECT 'loaded_hospital', 'county_id_null', count(*) FILTER (WHERE county_id IS NULL) FROM loaded_hospital
UNION ALL
SELECT 'loaded_hospital', 'county_id_orphan', count(*) FILTER (WHERE county_id IS NOT NULL
  AND county_id NOT IN (SELECT county_id FROM loaded_county WHERE county_id IS NOT NULL)) FROM loaded_hospital
UNION ALL
SELECT 'loaded_fact', 'county_id_null', count(*) FILTER (WHERE county_id IS NULL) FROM loaded_fact
UNION ALL
SELECT 'loaded_fact', 'county_id_orphan', count(*) FILTER (WHERE county_id IS NOT NULL
  AND county_id NOT IN (SELECT county_id FROM loaded_county WHERE county_id IS NOT NULL)) FROM loaded_fact
UNION ALL
SELECT 'loaded_fact', 'hospital_id_null', count(*) FILTER (WHERE hospital_id IS NULL) FROM loaded_fact
UNION ALL
SELECT 'loaded_fact', 'hospital_id_orphan', count(*) FILTER (WHERE hospital_id IS NOT NULL
  AND hospital_id NOT IN (SELECT hospital_id FROM loaded_hospital WHERE hospital_id IS NOT NULL)) FROM loaded_fact
UNION ALL
SELECT 'loaded_fact', 'measure_id_null', count(*) FILTER (WHERE measure_id IS NULL) FROM loaded_fact
UNION ALL
SELECT 'loaded_fact', 'measure_id_orphan', count(*) FILTER (WHERE measure_id IS NOT NULL
  AND measure_id NOT IN (SELECT measure_id FROM loaded_measure WHERE measure_id IS NOT NULL)) FROM loaded_fact
UNION ALL
SELECT 'loaded_fact', 'survey_id_null', count(*) FILTER (WHERE survey_id IS NULL) FROM loaded_fact
UNION ALL
SELECT 'loaded_fact', 'survey_id_orphan', count(*) FILTER (WHERE survey_id IS NOT NULL
  AND survey_id NOT IN (SELECT survey_id FROM loaded_survey WHERE survey_id IS NOT NULL)) FROM loaded_fact"""
