"""Hand-made inputs for the rules the reports and the star must follow."""

import datetime as dt

import pytest

from tests.rows import BASE_TIME, hospital, raw_rows
from wardstat.plans import care, overview, ratings, response_rates, star
from wardstat.plans.cleaning import clean_extract, report_rows
from wardstat.plans.quality import unparsed_values


def test_keys_number_combinations_by_first_appearance(spark):
    raw = raw_rows(
        spark,
        [
            hospital(question="B"),
            hospital(question="A"),
            hospital(question="B"),
            hospital(question="C", source_file="f0.csv", received_at=BASE_TIME + dt.timedelta(days=1)),
        ],
    )
    survey = star.dim_survey(clean_extract(raw.repartition(4)))
    assert {r.survey_question: r.survey_id for r in survey.collect()} == {"B": 1, "A": 2, "C": 3}


def test_null_footnotes_share_one_survey_key(spark):
    raw = raw_rows(spark, [hospital(question="Q", star_rating_footnote=None)] * 2)
    clean = clean_extract(raw)
    tables = star.build_star(clean)
    assert tables["dim_survey_details"].count() == 1
    assert [r.survey_id for r in tables["fact_survey_response"].collect()] == [1, 1]


def test_row_grain_and_hospital_grain_totals(spark):
    raw = raw_rows(spark, [hospital(measure_id=f"M{i}") for i in range(3)] + [hospital(provider_id="0002", city=None, completed_surveys="10")])
    rows = report_rows(raw)
    assert overview.overview_totals(rows).first().asDict() == {"total_surveys": 910, "total_hospitals": 2}
    assert overview.overview_totals_hospital_grain(rows).first().total_surveys == 310
    assert [r.city for r in overview.surveys_by_city(rows).collect()] == ["TOWN"]


def test_unparsed_counts_sum_to_zero_and_keep_their_rows(spark):
    raw = raw_rows(
        spark,
        [
            hospital(provider_id="1", state="AK", completed_surveys="Not Available"),
            hospital(provider_id="2", state="AK", completed_surveys="Not Applicable"),
            hospital(provider_id="3", state="AL", completed_surveys="1,250"),
        ],
    )
    rows = report_rows(raw)
    assert rows.count() == 2
    assert report_rows(raw, strict=True).count() == 0
    assert {r.state: r.surveys for r in overview.surveys_by_state(rows).collect()} == {"AK": 0.0, "AL": 0.0}


def test_unparsed_cells_are_listed_from_one_parse(spark):
    bad = hospital(star_rating="12d", answer_percent="1e999", completed_surveys="", response_rate=" 7\u00a0", measure_start_date="02/30/2020")
    raw = raw_rows(spark, [bad, hospital(completed_surveys=None, response_rate="NA"), dict(bad, record_no=1), {}])
    found = unparsed_values(raw)
    cells = [("answer_percent", "1e999"), ("measure_start_date", "02/30/2020"), ("star_rating", "12d")]
    assert sorted(tuple(r) for r in found.collect()) == sorted([("f1.csv", 1, *cell) for cell in cells] * 2)
    assert found._jdf.queryExecution().executedPlan().toString().count("RLIKE(star_rating") == 1


def test_ties_go_to_the_smallest_state(spark):
    raw = raw_rows(spark, [hospital(provider_id="1", state="AL"), hospital(provider_id="2", state="AK")])
    assert overview.top_state(report_rows(raw)).first().asDict() == {"state": "AK", "surveys": 300}


def test_providers_list_by_numeric_id(spark):
    raw = raw_rows(spark, [hospital(provider_id=p, name=f"H{p}") for p in ["010001", "9", "10"]])
    got = overview.surveys_by_hospital(report_rows(raw)).collect()
    assert [r.provider_id for r in got] == ["9", "10", "010001"]


def test_namesakes_in_one_place_merge_in_ratings(spark):
    raw = raw_rows(
        spark,
        [
            hospital(provider_id="1", name="SAME", star_rating="2"),
            hospital(provider_id="2", name="SAME", star_rating="4"),
        ],
    )
    got = ratings.hospital_ratings(report_rows(raw)).collect()
    assert [(r.hospital_name, r.avg_star_rating) for r in got] == [("SAME", 3.0)]


def test_city_count_from_largest_namesake_directory_from_all(spark):
    recs = [hospital(provider_id=f"A{i}", name=f"A{i}", city="SPRING", state="AL") for i in range(3)]
    recs += [hospital(provider_id=f"C{i}", name=f"C{i}", city="SPRING", state="CA") for i in range(2)]
    rows = report_rows(raw_rows(spark, recs))
    assert ratings.city_hospital_count(rows, "SPRING").first().asDict() == {"city": "SPRING", "hospital_count": 3}
    assert ratings.city_directory(rows, "SPRING").count() == 5
    assert ratings.city_directory(rows, "SPRING", state="CA").count() == 2


def test_county_means_weigh_rows(spark):
    recs = [hospital(provider_id="1", response_rate="10", measure_id=f"M{i}") for i in range(3)]
    recs.append(hospital(provider_id="2", response_rate="30"))
    got = response_rates.top_counties(report_rows(raw_rows(spark, recs))).first()
    assert got.avg_response_rate == 15.0


def test_measure_summary_counts_distinct_rates(spark):
    recs = [hospital(response_rate=r, record_no=i) for i, r in enumerate(["20", "20", "30"])]
    got = response_rates.response_rate_summary(report_rows(raw_rows(spark, recs))).first()
    assert (got.hospitals, got.mean_rate, got.median_rate) == (2, 25.0, 25.0)


def test_exact_median_interpolates(spark):
    recs = [hospital(provider_id=str(i), response_rate=r) for i, r in enumerate(["1", "2", "3", "10"])]
    got = response_rates.median_response_rate(report_rows(raw_rows(spark, recs))).first()
    assert got.median_rate == 2.5


def test_rating_tree_weights(spark):
    recs = [
        hospital(provider_id="1", name="H1", star_rating="2"),
        hospital(provider_id="2", name="H2", star_rating="4"),
    ]
    tree = ratings.rating_tree(ratings.hospital_ratings(report_rows(raw_rows(spark, recs))))
    nodes = {(r.level, r.hospital_name): (r.rating_sum, r.weighted_rating) for r in tree.collect()}
    assert nodes[("city", None)] == (6.0, 20.0 / 6.0)
    assert nodes[("county", None)] == (6.0, 20.0 / 6.0)
    assert nodes[("hospital", "H1")] == (2.0, 2.0)


def test_linear_scores_need_the_literal_suffix(spark):
    recs = [
        hospital(measure_id="HXLINEARXSCORE", linear_mean_value="80", question="x - linear mean score"),
        hospital(measure_id="H_A_LINEAR_SCORE", linear_mean_value="80", question="x - linear mean score"),
    ]
    scores = care.care_dimension_scores(report_rows(raw_rows(spark, recs))).collect()
    assert [r.measure_id for r in scores] == ["H_A_LINEAR_SCORE"]


def test_correlations_need_five_pairs_and_allow_constants(spark):
    recs = []
    for i, (x, y) in enumerate([(1, 2), (2, 1), (3, 4), (4, 3), (5, 5)]):
        pid = f"P{i}"
        recs.append(hospital(provider_id=pid, measure_id="H_N_LINEAR_SCORE", question="Nurse talk - linear mean score", linear_mean_value=str(x)))
        recs.append(hospital(provider_id=pid, measure_id="H_R_LINEAR_SCORE", question="Overall hospital rating - linear mean score", linear_mean_value=str(y)))
        recs.append(hospital(provider_id=pid, measure_id="H_C_LINEAR_SCORE", question="Quiet - linear mean score", linear_mean_value="7"))
        if i < 4:
            recs.append(hospital(provider_id=pid, measure_id="H_D_LINEAR_SCORE", question="Doctor - linear mean score", linear_mean_value=str(i)))
    matrix = care.hospital_dimension_matrix(care.labelled_scores(report_rows(raw_rows(spark, recs))))
    corr = {(r.care_dimension, r.outcome): r.r for r in care.dimension_correlations(matrix).collect()}
    assert corr == {("Nurse Talk", "Overall Hospital Rating"): 0.8, ("Quiet", "Overall Hospital Rating"): None}
    nurse = care.nurse_correlations(matrix).first()
    assert nurse.nurse_dimension == "Nurse Talk"
    assert nurse.rating_r == pytest.approx(0.8)
    assert nurse.recommend_r is None
    wide = {r.care_dimension: r for r in care.correlation_matrix(care.dimension_correlations(matrix)).collect()}
    assert wide["Nurse Talk"].overall_hospital_rating == 0.8 and wide["Nurse Talk"].recommend_hospital is None


def test_empty_input_keeps_schemas(spark):
    rows = report_rows(raw_rows(spark, [hospital()])).limit(0)
    kpis = overview.overview_kpis(rows).collect()
    assert len(kpis) == 1 and kpis[0].total_surveys == 0 and kpis[0].best_hospital_name is None
    assert response_rates.median_response_rate(rows).first().median_rate is None
    assert response_rates.response_rate_histogram(rows).count() == 0
    matrix = care.hospital_dimension_matrix(care.labelled_scores(rows))
    assert care.nurse_correlations(matrix).collect()[0].asDict() == {
        "nurse_dimension": None,
        "rating_r": None,
        "recommend_r": None,
    }
    assert ratings.rating_drilldown(ratings.hospital_ratings(rows)).count() == 0


def test_round_trip_through_the_star_loses_what_it_should(spark):
    raw = raw_rows(
        spark,
        [
            hospital(provider_id="1", county=None, phone_number="555"),
            hospital(provider_id="2", phone_number="555", location="2 MAIN ST"),
        ],
    )
    flat = star.star_report_rows(star.build_star(clean_extract(raw))).collect()
    assert [(r.provider_id, r.phone_number, r.address) for r in flat] == [("2", None, "2 MAIN ST")]
