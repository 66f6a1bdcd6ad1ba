"""Column expressions: parsing, text cleaning, rounding and ordering."""

import math

import pytest
from pyspark.sql import functions as F

from wardstat.functions import care_dimension, digit_id_order, parse_date, parse_number, pearson, round_half_even
from wardstat.functions import null_tokens, strip, title_case


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_parse_finite_decimals_only(spark):
    raw = ["12.5", "1e3", "1,200", "12d", "NaN", " 45 ", "inf", "1e400", "-3", "+.5", "45.", "--", "-", "", None]
    got = _one(spark, parse_number, raw)
    assert got == [12.5, 1000.0, None, None, None, 45.0, None, None, -3.0, 0.5, 45.0, None, None, None, None]


def test_numbers_ignore_unicode_outer_space(spark):
    assert _one(spark, parse_number, [" 12 ", "\t7\n"]) == [12.0, 7.0]


def test_dates_need_a_real_day(spark):
    import datetime as dt

    raw = ["04/01/2015", "4/1/2015", "02/30/2015", "2015-04-01", "2015-4-1", "junk", "Not Applicable", None]
    got = _one(spark, parse_date, raw)
    assert got == [dt.date(2015, 4, 1), dt.date(2015, 4, 1), None, dt.date(2015, 4, 1), None, None, None, None]


def test_cells_are_parsed_whatever_they_start_with(spark):
    raw = ["A1", "z1", "~1", "@1", "_1", "\u00e91", "\u00a012", "\u300012", "\x0012", "007", "-0.5e1"]
    assert _one(spark, parse_number, raw) == [None] * 6 + [12.0, 12.0, None, 7.0, -5.0]
    days = ["1/1/0000", "2/29/2021", "13/1/2020", "1/1/2020 ", "2020-01-01T00", "12/31/9999"]
    assert [str(d) for d in _one(spark, lambda c: parse_date(c).cast("string"), days)] == ["0000-01-01"] + ["None"] * 4 + ["9999-12-31"]


def test_null_tokens_are_exact(spark):
    raw = ["Not Applicable", "not applicable", "N/A", "Not Available", " NA", "", "#N/A N/A"]
    assert _one(spark, null_tokens, raw) == [None, "not applicable", None, "Not Available", " NA", None, None]


@pytest.mark.parametrize(
    "question, label",
    [
        ("follow-up CARE - linear mean score", "Follow-Up Care"),
        ("doctor's explanations - linear mean score", "Doctor'S Explanations"),
        ("Quiet at night - linear mean score", "Quiet At Night"),
        ("  Quiet at night  -  linear mean score\n", "Quiet At Night"),
        ("Quiet at night - linear mean score\t", "Quiet At Night - Linear Mean Score"),
        ("Quiet at night - Linear Mean Score", "Quiet At Night - Linear Mean Score"),
        ("école 2nd floor", "École 2Nd Floor"),
        (None, None),
    ],
)
def test_care_dimension_labels(spark, question, label):
    assert _one(spark, care_dimension, [question]) == [label]


def test_strip_and_title_case(spark):
    assert _one(spark, strip, ["\t a b  "]) == ["a b"]
    assert _one(spark, title_case, ["hELLO wORLD-x", ""]) == ["Hello World-X", ""]


def test_round_half_even_in_double_arithmetic(spark):
    values = [3.125, 0.125, 2.5, 1.5, 2.345, -2.5, 24.75]
    got = _one(spark, lambda c: round_half_even(c, 2), values, "double")
    assert got == [round(v * 100) / 100 for v in values]
    got1 = _one(spark, lambda c: round_half_even(c, 1), values, "double")
    assert got1 == [round(v * 10) / 10 for v in values]


def test_digit_ids_sort_by_value(spark):
    df = spark.createDataFrame([(p,) for p in ["010001", "9", "10", "A1", "0000010 ", "007"]], "p string")
    order = digit_id_order(F.col("p")) + [F.col("p")]
    assert [r.p for r in df.orderBy(*order).collect()] == ["007", "9", "10", "010001", "0000010 ", "A1"]


def test_pearson_complete_pairs_and_constant_sides(spark):
    pairs = [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (5.0, 5.0), (None, 1.0), (6.0, None)]
    df = spark.createDataFrame(pairs, "x double, y double")
    r = df.agg(pearson(F.col("y"), F.col("x")).alias("r")).first().r
    assert math.isclose(r, 0.8, rel_tol=1e-12)
    const = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "x double, y double")
    assert const.agg(pearson(F.col("y"), F.col("x")).alias("r")).first().r is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson(F.col("y"), F.col("x")).alias("r")).first().r is None
