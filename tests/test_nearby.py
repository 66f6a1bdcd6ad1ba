"""Neighbouring hospitals at places where coordinates are awkward, and against all pairs."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, data_dir, duck
from tests.rows import hospital, raw_rows
from wardstat.plans import nearby
from wardstat.plans.cleaning import report_rows
from wardstat.plans.nearby import NEARBY_HOSPITALS_SQL, nearby_hospitals, nearby_hospitals_job


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_pairs(spark, scale):
    assert_same(nearby_hospitals_job(spark, data_dir(scale)), duck(data_dir(scale)), NEARBY_HOSPITALS_SQL)


def _found(spark, places, km):
    """(nearby, nearby_avg, better) of made-up hospitals at ``places``, rated 1, 2, 3 ..."""
    records = [hospital(provider_id=f"{i}", star_rating=str(i), location=place) for i, place in enumerate(places, 1)]
    return {r.provider_id: (r.nearby, r.nearby_avg, r.better) for r in nearby_hospitals(report_rows(raw_rows(spark, records)), km).collect()}


def test_date_line_and_pole(spark):
    places = ["A\n(0.0, 179.9)", "B (0, -179.9) ", "(89.9, 0.0)", "(89.9, 180.0)", "(0.0, 0.0)"]
    assert _found(spark, places, 50) == {"1": (1, 2.0, 1), "2": (1, 1.0, 0), "3": (1, 4.0, 1), "4": (1, 3.0, 0), "5": (0, None, 0)}
    assert all(found[0] == 4 for found in _found(spark, places, 30000).values())


def test_same_point_and_unusable_rows(spark):
    places = ["(10.5, 180.0)", "(10.50, -180)", "(10.6, 180.0)", None, "", "no point", "(1.0, 2.0) later", "(1, x)"]
    assert _found(spark, places, 0) == {"1": (1, 2.0, 1), "2": (1, 1.0, 0), "3": (0, None, 0)}


def test_sites_are_compared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearby, "TASK_SITES", 5)
    records = [hospital(provider_id=f"{i}", star_rating="3", location=f"(10.0, {i / 1000})") for i in range(200)]
    found = nearby_hospitals(report_rows(raw_rows(spark, records)), 50)
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 40
    assert found.where("nearby = 199").count() == 200
