"""Order statistics, score distributions, rating drivers and corrections on small made-up rows."""

import datetime as dt
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from wardstat.operators.order_stats import exact_medians, round_bins, values_in_order
from wardstat.plans.trends import care_score_distribution, rating_drivers

MATRIX = "provider_id string, care_dimension string, avg_score double"


def test_places_and_medians(spark):
    random = np.random.default_rng(2)
    groups = {"large": random.normal(size=3_001), "ties": random.integers(0, 4, 800) / 4, None: np.array([3.5, -1.0]), "one": np.array([7.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), ("empty", None)]
    placed = values_in_order(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v").checkpoint()
    expected = {(g, float(v)): (int((values == v).sum()), int((values < v).sum()), len(values)) for g, values in groups.items() for v in values}
    assert {(r.g, r.v): (r.rows, r.rows_before, r.rows_all) for r in placed.collect()} == expected
    found = {r.g: r["median"] for r in exact_medians(placed, ["g"], "v").collect()}
    assert found == pytest.approx({g: median(values.tolist()) for g, values in groups.items()}, abs=1e-15)


def _bins(values, most=20):
    """Bin, lower and upper edge of each value in exact decimal arithmetic."""
    exact = [Decimal(v) for v in values]
    for power in range(30):
        for step in (1, 2, 5):
            width = Decimal(step * 10**power) / 10
            # Edges are the doubles nearest to the multiples of the width.
            def at(x, width=width):
                k = int(x // width) - 2
                while Decimal(float((k + 1) * width)) <= x:
                    k += 1
                return k
            first, last = at(min(exact)), at(max(exact))
            if last - first < most:
                return [(at(x) - first + 1, float(at(x) * width), float((at(x) + 1) * width)) for x in exact]


@pytest.mark.parametrize("values", [
    [70.3, 70.25, 71.0, 72.29999999999999, 72.3], [-3.2, 4.7, 0.0, 15.9], [88.8], [88.8] * 4, [0.1 * i for i in range(21)], [0.1 * i for i in range(20)],
    [1e9, -1e9, 3.0], [0.0, 2.0], [0.0, 1.9999999], [1.1, 2.2, 3.3000000000000003], [-0.1, -0.30000000000000004], [99.95, 100.0, 61.3, 80.00000000000001],
])
def test_round_edges(spark, values):
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [("b", 99, 5.0)], "g string, i int, v double")
    found = sorted((r.i, r.bin, r.bin_from, r.bin_to) for r in round_bins(rows, ["g"], "v").where("g = 'a'").collect())
    assert [f[1:] for f in found] == _bins(values)


def test_score_distribution(spark):
    random = np.random.default_rng(4)
    scores = {"Care": np.round(random.normal(80, 6, 300), 3), "Few": np.array([50.0, 50.0, 90.0])}
    rows = [(f"p{i}", d, float(v)) for d, values in scores.items() for i, v in enumerate(values)]
    found = {(r.care_dimension, r.bin): (r.bin_from, r.bin_to, r.hospitals, r.median_score) for r in care_score_distribution(spark.createDataFrame(rows, MATRIX)).collect()}
    expected = {}
    for d, values in scores.items():
        placed = _bins(values.tolist())
        for bin_ in placed:
            expected[d, bin_[0]] = (bin_[1], bin_[2], placed.count(bin_), pytest.approx(median(values.tolist())))
    assert found == expected


def test_rating_drivers(spark):
    random = np.random.default_rng(6)
    x = random.normal(70, 5, (200, 3))
    rating = 2 * x[:, 0] - x[:, 1] + random.normal(0, 3, 200)
    columns = {"A": x[:, 0], "B": x[:, 1], "C": x[:, 2], "Overall Hospital Rating": rating, "Recommend Hospital": np.full(200, 5.0), "Rare": x[:, 0]}
    rows = [(f"p{i}", d, float(v)) for d, values in columns.items() for i, v in enumerate(values) if (d != "Rare" or i < 90) and (d != "C" or i >= 20)]
    found = {(r.outcome, r.care_dimension): r for r in rating_drivers(spark.createDataFrame(rows, MATRIX)).collect()}
    scaled = [(v - v.mean()) / v.std() for v in (x[20:, 0], x[20:, 1], x[20:, 2], rating[20:])]
    effects, rest, *_ = np.linalg.lstsq(np.column_stack(scaled[:3]), scaled[3])
    assert set(found) == {(o, d) for o in ("Overall Hospital Rating", "Recommend Hospital") for d in "ABC"}
    for d, effect in zip("ABC", effects, strict=True):
        r = found["Overall Hospital Rating", d]
        assert (r.effect, r.r_squared, r.hospitals) == (pytest.approx(effect), pytest.approx(1 - rest[0] / 180), 180)
        assert tuple(found["Recommend Hospital", d])[2:] == (None, None, 180)
    # A dimension that repeats another leaves no unique fit.
    twice = rows + [(p, "D", v + 1) for p, d, v in rows if d == "A"]
    assert {r.effect for r in rating_drivers(spark.createDataFrame(twice, MATRIX)).collect()} == {None}
    assert rating_drivers(spark.createDataFrame([], MATRIX)).collect() == []
