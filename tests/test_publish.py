"""Published report tables equal the reports computed directly."""

import pytest

from tests.oracle import canon, data_dir
from wardstat.plans.cleaning import report_rows
from wardstat.plans.publish import DERIVED_REPORTS, load_report_rows, publish_reports, report_builders, store_report_base
from wardstat.plans.star import extract_order, star_order, star_report_rows
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir
from wardstat.sources.warehouse import read_loaded_star


@pytest.mark.parametrize("source", ["extract", "star"])
def test_every_published_table_round_trips(spark, source):
    folder = data_dir("odd")
    if source == "extract":
        rows = report_rows(read_extract_folder(spark, folder))
        order = extract_order()
    else:
        rows = star_report_rows(read_loaded_star(spark, folder))
        order = star_order()
    published = {r.report_name: r for r in publish_reports(spark, rows, new_run_dir(spark, "test_publish"), source).collect()}
    builders = report_builders(order)
    for name, (base, build) in DERIVED_REPORTS.items():
        builders[name] = lambda rows, first=builders[base], then=build: then(first(rows))
    assert set(published) == set(builders) and "care_dimension_scores" in published
    for name, build in builders.items():
        stored = spark.read.parquet(published[name].path)
        direct = build(rows)
        assert stored.columns == direct.columns, name
        assert published[name].row_count == stored.count(), name
        assert canon(stored.collect()) == canon(direct.collect()), name


def test_unknown_source_is_refused(spark):
    rows = report_rows(read_extract_folder(spark, data_dir("sf0.001")))
    with pytest.raises(ValueError):
        publish_reports(spark, rows, new_run_dir(spark, "test_publish"), "elsewhere")


def test_report_rows_come_from_the_chosen_source(spark):
    folder = data_dir("odd")
    extract = load_report_rows(spark, folder, "extract")
    star_rows = load_report_rows(spark, folder, "star")
    assert extract.count() == report_rows(read_extract_folder(spark, folder)).count()
    assert star_rows.count() == star_report_rows(read_loaded_star(spark, folder)).count()
    assert "source_file" in extract.columns and "source_file" not in star_rows.columns
    with pytest.raises(ValueError):
        load_report_rows(spark, folder, "elsewhere")


def test_reports_from_the_stored_report_base(spark):
    raw = read_extract_folder(spark, data_dir("odd"))
    path = new_run_dir(spark, "test_report_base")
    direct = report_rows(raw)
    expected = (raw.count(), raw.count() - direct.count(), direct.count(), direct.where("completed_surveys is null").count())
    for _ in range(2):  # a rerun replaces the table
        assert tuple(store_report_base(spark, raw, path).first()) == expected
    stored = load_report_rows(spark, path, "stored")
    assert stored.schema == direct.schema and canon(stored.collect()) == canon(direct.collect())
    published = {r.report_name: r for r in publish_reports(spark, stored, new_run_dir(spark, "test_publish"), "stored").collect()}
    for name, build in report_builders(None).items():
        assert canon(spark.read.parquet(published[name].path).collect()) == canon(build(direct).collect()), name
    assert tuple(store_report_base(spark, raw.where("false"), path).first()) == (0, 0, 0, 0)
