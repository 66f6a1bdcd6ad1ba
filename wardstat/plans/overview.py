"""Headline figures: survey totals, best response rate, top city and state.

Every figure is a single aggregate over report rows (partial aggregation on
each task, then a small merge), and rankings are ordered limits, so none of
them sorts or shuffles the full input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.numeric import digit_id_order
from wardstat.operators.ranking import first_by, top_k
from wardstat.plans.cleaning import report_rows, with_report_rows
from wardstat.plans.star import extract_order, first_value, star_report_rows, with_star_rows
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.warehouse import read_loaded_star


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def surveys_by_hospital(rows: DataFrame, n: int = 20, order: Column | None = None) -> DataFrame:
    """First non-null survey count per (provider, name); the first n by provider id.

    All-digit ids sort by their value, so '9' < '10' < '010001'.
    """
    if not 20 <= n <= 200:
        raise ValueError("n must be between 20 and 200")
    named = rows.where(F.col("provider_id").isNotNull() & F.col("hospital_name").isNotNull())
    grouped = first_value(named, ["provider_id", "hospital_name"], "completed_surveys", order)
    sort = digit_id_order(F.col("provider_id")) + [F.col("provider_id"), F.col("hospital_name")]
    return top_k(grouped, sort, n, "position").select(
        "position", "provider_id", "hospital_name", "completed_surveys"
    )


def overview_totals(rows: DataFrame) -> DataFrame:
    """Row-grain survey sum (truncated) and the number of distinct providers."""
    return rows.agg(
        _sum0("completed_surveys").cast("long").alias("total_surveys"),
        F.count_distinct("provider_id").alias("total_hospitals"),
    )


def overview_totals_hospital_grain(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """Each provider's first non-null survey count added once."""
    per_provider = first_value(
        rows.where(F.col("provider_id").isNotNull()), ["provider_id"], "completed_surveys", order
    )
    return per_provider.agg(
        _sum0("completed_surveys").cast("long").alias("total_surveys"),
        F.count(F.lit(1)).alias("total_hospitals"),
    )


def approx_overview_totals(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact survey sum with a HyperLogLog++ estimate of distinct providers.

    The sketch has fixed size, so the distinct count needs no shuffle by
    provider; ``rsd`` is its relative standard deviation.
    """
    return rows.agg(
        _sum0("completed_surveys").cast("long").alias("total_surveys"),
        F.approx_count_distinct("provider_id", rsd).alias("total_hospitals"),
    )


def best_response_rate(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """Hospital name and rate of the first row holding the highest rate."""
    order = order if order is not None else extract_order()
    rated = rows.where(F.col("response_rate").isNotNull()).select(
        "hospital_name", "response_rate", order.alias("_order")
    )
    return first_by(rated, [F.col("response_rate").desc(), F.col("_order").asc()]).select(
        "hospital_name", "response_rate"
    )


def surveys_by_city(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("city", "state")
        .agg(_sum0("completed_surveys").alias("surveys"))
    )


def top_city(rows: DataFrame) -> DataFrame:
    """City and state with the largest row-grain survey sum."""
    best = first_by(
        surveys_by_city(rows),
        [F.col("surveys").desc(), F.col("city").asc(), F.col("state").asc()],
    )
    return best.select("city", "state", F.col("surveys").cast("long").alias("surveys"))


def surveys_by_state(rows: DataFrame) -> DataFrame:
    """Row-grain survey sum per state, unrounded."""
    return (
        rows.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(_sum0("completed_surveys").alias("surveys"))
    )


def top_state(rows: DataFrame) -> DataFrame:
    """State with the largest row-grain survey sum."""
    best = first_by(surveys_by_state(rows), [F.col("surveys").desc(), F.col("state").asc()])
    return best.select("state", F.col("surveys").cast("long").alias("surveys"))


def overview_kpis(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """The headline strip as one row, from two aggregations over the rows.

    One global aggregate gives the totals and the best-rate row (the first
    row, in ``order``, among those with the highest rate). One aggregate per
    (city, state), null keys kept, feeds both the top city and the top state,
    so the rows are read twice rather than once per figure. A part with no
    row gives nulls; the totals of an empty input are 0.
    """
    order = order if order is not None else extract_order()
    rate = F.col("response_rate")
    best_key = F.when(rate.isNotNull(), F.struct((-rate).alias("_neg_rate"), order.alias("_order")))
    overall = rows.agg(
        _sum0("completed_surveys").cast("long").alias("total_surveys"),
        F.count_distinct("provider_id").alias("total_hospitals"),
        F.min_by(F.struct("hospital_name", "response_rate"), best_key).alias("_best"),
    )
    places = rows.groupBy("city", "state").agg(F.sum("completed_surveys").alias("_s"))
    # The smallest key is the winner: most surveys first, then by name.
    surveys = F.coalesce(F.col("_s"), F.lit(0.0))
    city_key = F.when(F.col("city").isNotNull() & F.col("state").isNotNull(), F.struct((-surveys).alias("minus"), "city", "state"))
    states = places.groupBy("state").agg(F.sum("_s").alias("_s"), F.min(city_key).alias("_city"))
    state_key = F.when(F.col("state").isNotNull(), F.struct((-surveys).alias("minus"), "state"))
    winners = states.agg(F.min("_city").alias("_city"), F.min(state_key).alias("_state"))
    return overall.crossJoin(winners).select(  # one row each
        "total_surveys",
        "total_hospitals",
        F.col("_best.hospital_name").alias("best_hospital_name"),
        F.col("_best.response_rate").alias("best_response_rate"),
        F.col("_city.city").alias("top_city"),
        F.col("_city.state").alias("top_city_state"),
        (-F.col("_city.minus")).cast("long").alias("top_city_surveys"),
        F.col("_state.state").alias("top_state"),
        (-F.col("_state.minus")).cast("long").alias("top_state_surveys"),
    )


# --- jobs over a folder of tables ------------------------------------------------


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return report_rows(read_extract_folder(spark, folder))


def surveys_by_hospital_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return surveys_by_hospital(_rows(spark, folder), n)


def overview_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return overview_totals(_rows(spark, folder))


def overview_totals_hospital_grain_job(spark: SparkSession, folder: str) -> DataFrame:
    return overview_totals_hospital_grain(_rows(spark, folder))


def approx_overview_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_overview_totals(_rows(spark, folder))


def best_response_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_response_rate(_rows(spark, folder))


def top_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_city(_rows(spark, folder))


def top_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_state(_rows(spark, folder))


def surveys_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return surveys_by_state(_rows(spark, folder))


def overview_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return overview_kpis(_rows(spark, folder))


def overview_totals_star_job(spark: SparkSession, folder: str) -> DataFrame:
    return overview_totals(star_report_rows(read_loaded_star(spark, folder)))


# --- DuckDB statements of the same results (used by the tests) ------------------

_ORDER = "received_at, source_file, record_no"

SURVEYS_BY_HOSPITAL_SQL = with_report_rows(
    f"""SELECT CAST(row_number() OVER (ORDER BY
         CASE WHEN regexp_full_match(provider_id, '[0-9]+') THEN 0 ELSE 1 END,
         CASE WHEN regexp_full_match(provider_id, '[0-9]+') THEN length(ltrim(provider_id, '0')) END,
         CASE WHEN regexp_full_match(provider_id, '[0-9]+') THEN ltrim(provider_id, '0') END,
         provider_id, hospital_name) AS INTEGER) AS position,
       provider_id, hospital_name, completed_surveys
FROM (
  SELECT provider_id, hospital_name,
         arg_min(completed_surveys, ({_ORDER})) FILTER (WHERE completed_surveys IS NOT NULL) AS completed_surveys
  FROM report_rows
  WHERE provider_id IS NOT NULL AND hospital_name IS NOT NULL
  GROUP BY provider_id, hospital_name
) g
ORDER BY position
LIMIT 20"""
)

OVERVIEW_TOTALS_SQL = with_report_rows(
    """SELECT CAST(trunc(coalesce(sum(completed_surveys), 0)) AS BIGINT) AS total_surveys,
       count(DISTINCT provider_id) AS total_hospitals
FROM report_rows"""
)

OVERVIEW_TOTALS_HOSPITAL_GRAIN_SQL = with_report_rows(
    f"""SELECT CAST(trunc(coalesce(sum(c), 0)) AS BIGINT) AS total_surveys, count(*) AS total_hospitals
FROM (
  SELECT provider_id,
         arg_min(completed_surveys, ({_ORDER})) FILTER (WHERE completed_surveys IS NOT NULL) AS c
  FROM report_rows WHERE provider_id IS NOT NULL GROUP BY provider_id
) p"""
)

BEST_RESPONSE_RATE_SQL = with_report_rows(
    f"""SELECT hospital_name, response_rate FROM report_rows
WHERE response_rate IS NOT NULL
ORDER BY response_rate DESC, {_ORDER}
LIMIT 1"""
)

TOP_CITY_SQL = with_report_rows(
    """SELECT city, state, CAST(trunc(s) AS BIGINT) AS surveys FROM (
  SELECT city, state, coalesce(sum(completed_surveys), 0) AS s FROM report_rows
  WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city, state
) g ORDER BY s DESC, city, state LIMIT 1"""
)

TOP_STATE_SQL = with_report_rows(
    """SELECT state, CAST(trunc(s) AS BIGINT) AS surveys FROM (
  SELECT state, coalesce(sum(completed_surveys), 0) AS s FROM report_rows
  WHERE state IS NOT NULL GROUP BY state
) g ORDER BY s DESC, state LIMIT 1"""
)

SURVEYS_BY_STATE_SQL = with_report_rows(
    """SELECT state, CAST(coalesce(sum(completed_surveys), 0) AS DOUBLE) AS surveys FROM report_rows
WHERE state IS NOT NULL GROUP BY state"""
)

OVERVIEW_KPIS_SQL = with_report_rows(
    f"""SELECT
  (SELECT CAST(trunc(coalesce(sum(completed_surveys), 0)) AS BIGINT) FROM report_rows) AS total_surveys,
  (SELECT count(DISTINCT provider_id) FROM report_rows) AS total_hospitals,
  b.hospital_name AS best_hospital_name, b.response_rate AS best_response_rate,
  c.city AS top_city, c.state AS top_city_state, c.surveys AS top_city_surveys,
  s.state AS top_state, s.surveys AS top_state_surveys
FROM (SELECT 1) one
LEFT JOIN (SELECT hospital_name, response_rate FROM report_rows WHERE response_rate IS NOT NULL
           ORDER BY response_rate DESC, {_ORDER} LIMIT 1) b ON true
LEFT JOIN (SELECT city, state, CAST(trunc(s) AS BIGINT) AS surveys FROM (
             SELECT city, state, coalesce(sum(completed_surveys), 0) AS s FROM report_rows
             WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city, state) g
           ORDER BY s DESC, city, state LIMIT 1) c ON true
LEFT JOIN (SELECT state, CAST(trunc(s) AS BIGINT) AS surveys FROM (
             SELECT state, coalesce(sum(completed_surveys), 0) AS s FROM report_rows
             WHERE state IS NOT NULL GROUP BY state) g
           ORDER BY s DESC, state LIMIT 1) s ON true"""
)

OVERVIEW_TOTALS_STAR_SQL = with_star_rows(
    """SELECT CAST(trunc(coalesce(sum(completed_surveys), 0)) AS BIGINT) AS total_surveys,
       count(DISTINCT provider_id) AS total_hospitals
FROM star_rows"""
)
