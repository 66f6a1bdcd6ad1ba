"""The approximate queries stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from tests.oracle import data_dir
from wardstat.plans import overview, response_rates
from wardstat.plans.cleaning import report_rows
from wardstat.sources.extract import read_extract_folder


def _rank_ok(values, v):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return v in values and at_most >= 0.49 * n and below <= 0.51 * n


def test_approx_median_within_rank_error(spark):
    for name in ["sf0.01", "odd"]:
        rows = report_rows(read_extract_folder(spark, data_dir(name)))
        values = [r.response_rate for r in response_rates.provider_first_rates(rows).collect()]
        got = response_rates.approx_median_response_rate(rows).first().median_rate
        assert _rank_ok(values, got)


def test_approx_summary_matches_exact_except_median(spark):
    rows = report_rows(read_extract_folder(spark, data_dir("sf0.01")))
    exact = {r.measure_id: r for r in response_rates.response_rate_summary(rows).collect()}
    approx = {r.measure_id: r for r in response_rates.response_rate_summary(rows, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    points = response_rates.response_rate_points(rows)
    for m, e in exact.items():
        a = approx[m]
        assert (a.position, a.hospitals, a.mean_rate, a.min_rate, a.max_rate) == (
            e.position, e.hospitals, e.mean_rate, e.min_rate, e.max_rate
        )
        values = [r.response_rate for r in points.where(F.col("measure_id") == m).collect()]
        assert _rank_ok(values, a.median_rate)


def test_approx_distinct_within_five_percent(spark):
    for name in ["sf0.01", "odd"]:
        rows = report_rows(read_extract_folder(spark, data_dir(name)))
        exact = overview.overview_totals(rows).first()
        approx = overview.approx_overview_totals(rows).first()
        assert approx.total_surveys == exact.total_surveys
        assert abs(approx.total_hospitals - exact.total_hospitals) <= 0.05 * exact.total_hospitals
    empty = report_rows(read_extract_folder(spark, data_dir("sf0.01"))).limit(0)
    assert overview.approx_overview_totals(empty).first().total_hospitals == 0
