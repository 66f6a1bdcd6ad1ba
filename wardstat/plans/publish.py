"""Publish every report as its own table, as the dashboard would show them.

Report rows are built once from the chosen source (the extract, the warehouse
star, or report rows stored before) and written to the output folder; every
report then reads that materialised copy, so the source is scanned and cleaned
a single time and each report's lineage starts at a stored table. Reports that
build on the ratings or on the care matrix read those as published.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.parsing import is_null_token
from wardstat.plans import care, overview, ratings, response_rates
from wardstat.plans.cleaning import report_rows
from wardstat.plans.star import star_order, star_report_rows
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir, write_parquet
from wardstat.sources.warehouse import read_loaded_star

SOURCES = ("extract", "star", "stored")


Builder = Callable[[DataFrame], DataFrame]


def report_builders(order: Column | None) -> dict[str, Builder]:
    """The reports over report rows; ``order`` decides what 'first' means (None: extract order)."""
    return {
        "hospital_dimension_matrix": lambda rows: care.hospital_dimension_matrix(care.labelled_scores(rows)),
        "hospital_ratings": ratings.hospital_ratings,
        "surveys_by_hospital": partial(overview.surveys_by_hospital, order=order),
        "overview_totals": overview.overview_totals,
        "overview_totals_hospital_grain": partial(overview.overview_totals_hospital_grain, order=order),
        "best_response_rate": partial(overview.best_response_rate, order=order),
        "top_city": overview.top_city,
        "top_state": overview.top_state,
        "surveys_by_state": overview.surveys_by_state,
        "overview_kpis": partial(overview.overview_kpis, order=order),
        "measure_ranking": response_rates.measure_ranking,
        "response_rate_points": response_rates.response_rate_points,
        "response_rate_summary": response_rates.response_rate_summary,
        "top_counties": response_rates.top_counties,
        "top_hospitals": response_rates.top_hospitals,
        "hospital_response_rates": partial(response_rates.hospital_response_rates, order=order),
        "browse_response_rates": partial(response_rates.browse_response_rates, order=order),
        "response_rate_histogram": partial(response_rates.response_rate_histogram, order=order),
        "median_response_rate": partial(response_rates.median_response_rate, order=order),
        "state_response_rates": response_rates.state_response_rates,
        "multi_hospital_cities": ratings.multi_hospital_cities,
        "top_multi_hospital_cities": ratings.top_multi_hospital_cities,
        "city_hospital_count": ratings.city_hospital_count,
        "city_directory": partial(ratings.city_directory, order=order),
        "care_dimension_scores": care.care_dimension_scores,
        "care_dimension_averages": lambda rows: care.care_dimension_averages(care.labelled_scores(rows)),
    }


# Reports over a report that is published already.
DERIVED_REPORTS: dict[str, tuple[str, Builder]] = {
    "drilldown_options": ("hospital_ratings", ratings.drilldown_options),
    "rating_drilldown": ("hospital_ratings", ratings.rating_drilldown),
    "rating_tree": ("hospital_ratings", ratings.rating_tree),
    "dimension_correlations": ("hospital_dimension_matrix", care.dimension_correlations),
    "correlation_matrix": ("hospital_dimension_matrix", lambda matrix: care.correlation_matrix(care.dimension_correlations(matrix))),
    "nurse_correlations": ("hospital_dimension_matrix", care.nurse_correlations),
    "nurse_rating_pairs": ("hospital_dimension_matrix", care.nurse_rating_pairs),
}


def publish_reports(
    spark: SparkSession, rows: DataFrame, out_dir: str, source: str = "extract", parallel: int = 4
) -> DataFrame:
    """Write report rows once, then every report to ``out_dir``/<report>.

    Reports are small jobs over the same stored rows; ``parallel`` of them
    are submitted at once so the cluster is not left idle between them.
    Returns one row per published table: report_name, row_count and path.
    """
    if source not in SOURCES:
        raise ValueError(f"source must be one of {SOURCES}")
    if source != "stored":
        base_path = f"{out_dir}/_report_rows"
        write_parquet(rows, base_path)
        rows = spark.read.parquet(base_path)

    def publish_one(name: str, build: Builder, base: DataFrame) -> tuple[str, int, str]:
        path = f"{out_dir}/{name}"
        return name, write_parquet(build(base), path), path

    def publish_derived(item: tuple[str, tuple[str, Builder]]) -> tuple[str, int, str]:
        name, (base, build) = item
        return publish_one(name, build, spark.read.parquet(f"{out_dir}/{base}"))

    builders = report_builders(star_order() if source == "star" else None)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        published = list(pool.map(lambda item: publish_one(*item, rows), builders.items()))
        published += pool.map(publish_derived, DERIVED_REPORTS.items())
    return spark.createDataFrame(published, "report_name string, row_count bigint, path string")


def store_report_base(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the report rows of the raw extract as one typed table at ``path``.

    Later reports read it with ``load_report_rows(spark, path, "stored")``. A
    rerun replaces the table. Returns one row: rows_read, rows_dropped (without a
    survey count), rows_stored and unparsed_counts (stored with a null count).
    """
    seen = Observation()
    counted = raw.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(is_null_token(F.col("completed_surveys"))).alias("dropped"))
    report_rows(counted).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.agg(
        F.lit(int(seen.get["read"])).cast("long").alias("rows_read"), F.lit(int(seen.get["dropped"])).cast("long").alias("rows_dropped"),
        F.count("*").alias("rows_stored"), F.count_if(F.col("completed_surveys").isNull()).alias("unparsed_counts"),
    )


def load_report_rows(spark: SparkSession, folder: str, source: str = "extract") -> DataFrame:
    """Report rows from the folder's extract, or from its loaded warehouse star.

    With ``source="stored"``, ``folder`` is a table that ``store_report_base``
    wrote, and nothing is parsed again. All give the same flat layout; the star path has no extract-order
    columns, carries the star's rounding, and drops rows the star lost.
    """
    if source not in SOURCES:
        raise ValueError(f"source must be one of {SOURCES}")
    if source == "stored":
        return spark.read.parquet(folder)
    if source == "extract":
        return report_rows(read_extract_folder(spark, folder))
    return star_report_rows(read_loaded_star(spark, folder))


def publish_reports_job(spark: SparkSession, folder: str, source: str = "extract") -> DataFrame:
    """Publish every report from the folder's extract (or its loaded star)."""
    rows = load_report_rows(spark, folder, source)
    return publish_reports(spark, rows, new_run_dir(spark, "publish_reports"), source)


def store_report_base_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the folder's report rows under the shared work folder; returns the counts."""
    return store_report_base(spark, read_extract_folder(spark, folder), new_run_dir(spark, "report_base"))
