"""Hospital histories and delivery comparisons against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict
from statistics import fmean

import pytest

from tests.oracle import canon, data_dir
from tests.rows import hospital, raw_rows
from wardstat.plans.cleaning import clean_extract
from wardstat.plans.history import ENTRY, compare_delivery_job, hospital_history, hospital_history_job
from wardstat.sources.delivered import delivered_rows, read_delivered_files
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.warehouse import read_loaded_star


def _history(rows):
    held, periods = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.provider_id is not None and r.measure_start_date is not None:
            held[tuple(r[c] for c in ENTRY)].add(r.measure_start_date)
            periods[r.provider_id].add(r.measure_start_date)
    out = []
    for entry, own in held.items():
        run = []
        for period in [*sorted(periods[entry[0]]), None]:
            if period in own:
                run.append(period)
            elif run:
                out.append((*entry, run[0], run[-1], run[-1] == max(periods[entry[0]])))
                run = []
    return out


def test_moving_away_and_back(spark):
    # A made-up hospital that moves for one year, and closes for another.
    places = {2015: "OLD", 2016: "OLD", 2017: "NEW", 2018: "OLD", 2020: "OLD"}
    records = [hospital(city=c, measure_start_date=f"01/01/{y}") for y, c in places.items()] * 2 + [hospital(provider_id=None), hospital(measure_start_date="never")]
    found = hospital_history(clean_extract(raw_rows(spark, records))).select("city", "first_period", "last_period", "is_current").collect()
    day = lambda y: dt.date(y, 1, 1)
    assert {tuple(r) for r in found} == {("OLD", day(2015), day(2016), False), ("NEW", day(2017), day(2017), False), ("OLD", day(2018), day(2020), True)}


@pytest.mark.parametrize("scale", ["odd"])
def test_history_of_all_deliveries(spark, scale):
    folder = data_dir(scale)
    columns = [*ENTRY, "measure_start_date"]
    rows = clean_extract(read_extract_folder(spark, folder), columns).collect() + clean_extract(delivered_rows(read_delivered_files(spark, folder)), columns).collect()
    assert canon(hospital_history_job(spark, folder).collect()) == canon(_history(rows))


@pytest.mark.parametrize("scale", ["odd"])
def test_delivery_against_the_last_load(spark, scale):
    folder = data_dir(scale)
    sides = [defaultdict(list), defaultdict(list)]
    for r in read_loaded_star(spark, folder)["fact_survey_response"].collect():
        sides[0][r.measure_id].append((r.hospital_id, r.linear_mean_value, r.answer_percent, r.patient_survey_star_rating))
    for r in clean_extract(delivered_rows(read_delivered_files(spark, folder))).collect():
        sides[1][r.measure_id].append((r.provider_id, r.linear_mean_value, r.answer_percent, r.star_rating))
    expected = []
    for measure in {*sides[0], *sides[1]} - {None}:
        before, now = ([(h, float(next(v for v in values if v is not None))) for h, *values in side[measure] if h is not None and any(v is not None for v in values)] for side in sides)
        if before or now:
            old, new = {h for h, _ in before}, {h for h, _ in now}
            means = [fmean(v for _, v in rows) if rows else None for rows in (before, now)]
            expected.append((measure, len(old), len(new), len(old - new), len(new - old), *means))
    assert canon(compare_delivery_job(spark, folder).collect(), 6) == canon(expected, 6)
