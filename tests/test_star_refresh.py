"""Full star refresh: loads, reruns, validation and partition independence."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import canon, data_dir
from tests.rows import hospital, raw_rows
from wardstat.plans import star
from wardstat.plans.cleaning import clean_extract
from wardstat.sources.extract import read_extract_folder
from wardstat.sources.sinks import new_run_dir, shared_dir


def _tables(spark, db):
    return {t: canon(spark.table(f"{db}.{t}").collect()) for t in star.STAR_TABLES}


def test_refresh_loads_and_rerun_changes_nothing(spark):
    db = f"refresh_{uuid.uuid4().hex[:8]}"
    location = f"{shared_dir(spark)}/tests/{db}"
    raw = read_extract_folder(spark, data_dir("sf0.001"))
    counts = star.star_refresh(spark, raw, db, location, new_run_dir(spark, "test_refresh")).collect()
    assert [r.table_name for r in counts] == star.STAR_TABLES
    assert [r.position for r in counts] == [1, 2, 3, 4, 5]
    assert counts[-1].row_count == raw.count()
    clean = clean_extract(raw)
    assert counts[0].row_count == star.dim_county(clean).count()
    first = _tables(spark, db)
    star.star_refresh(spark, raw, db, location, new_run_dir(spark, "test_refresh"))
    assert _tables(spark, db) == first


def test_failed_checks_replace_nothing(spark):
    db = f"refresh_{uuid.uuid4().hex[:8]}"
    location = f"{shared_dir(spark)}/tests/{db}"
    good = raw_rows(spark, [hospital(star_rating="4")])
    star.star_refresh(spark, good, db, location, new_run_dir(spark, "test_refresh"))
    before = _tables(spark, db)
    # Made-up bad load: a star rating too large for decimal(3,1) and a long id.
    bad = raw_rows(spark, [hospital(star_rating="1e2", provider_id="12345678901")])
    with pytest.raises(star.StarValidationError) as err:
        star.star_refresh(spark, bad, db, location, new_run_dir(spark, "test_refresh"))
    assert "patient_survey_star_rating out_of_range: 1" in str(err.value)
    assert "hospital_id max_length: 1" in str(err.value)
    assert _tables(spark, db) == before


def test_keys_do_not_depend_on_partitioning(spark):
    raw = read_extract_folder(spark, data_dir("odd"))
    one = clean_extract(raw.coalesce(1))
    many = clean_extract(raw.repartition(13, "provider_id"))
    for build in (star.dim_county, star.dim_survey):
        assert canon(build(one).collect()) == canon(build(many).collect())
    fact_one = star.build_star(one)["fact_survey_response"]
    fact_many = star.build_star(many)["fact_survey_response"]
    assert fact_one.exceptAll(fact_many).count() == 0 and fact_many.exceptAll(fact_one).count() == 0


def test_conform_check_has_twenty_rows(spark):
    got = star.conform_check_job(spark, data_dir("odd"))
    rows = got.collect()
    assert len(rows) == 20
    bad = {(r.table_name, r.column_name, r.check_name): r.violations for r in rows if r.violations}
    assert bad[("dim_hospital_details", "hospital_id", "not_null")] == 1
    assert got.where(F.col("violations") < 0).count() == 0


def test_loaded_tables_flatten_to_the_rebuilt_rows(spark):
    from wardstat.sources.warehouse import read_star_tables

    db = f"refresh_{uuid.uuid4().hex[:8]}"
    location = f"{shared_dir(spark)}/tests/{db}"
    raw = read_extract_folder(spark, data_dir("sf0.001"))
    star.star_refresh(spark, raw, db, location, new_run_dir(spark, "test_refresh"))
    loaded = star.star_report_rows(read_star_tables(spark, db))
    rebuilt = star.star_report_rows(star.build_star(clean_extract(raw)))
    assert canon(loaded.collect()) == canon(rebuilt.collect())


def test_landing_reports_counts_and_partitions(spark):
    from wardstat.plans.cleaning import land_extract
    from wardstat.sources.sinks import child_names

    raw = read_extract_folder(spark, data_dir("odd"))
    path = new_run_dir(spark, "test_landing")
    report = land_extract(raw, path, partition_by=["state"])
    assert report.rows_read == report.rows_written == raw.count()
    assert any(name.startswith("state=") for name in child_names(spark, path))
    assert spark.read.parquet(path).count() == report.rows_written


def test_dimensions_over_the_broadcast_bound_give_the_same_fact(spark):
    from wardstat.operators.joins import sized_side

    clean = clean_extract(read_extract_folder(spark, data_dir("odd")))
    shuffled = star.fact_survey_response(
        clean,
        sized_side(star.dim_county(clean), max_rows=0),
        sized_side(star.dim_survey(clean), max_rows=0),
    )
    default = star.build_star(clean)["fact_survey_response"]
    assert canon(shuffled.collect()) == canon(default.collect())


def test_creating_tables_twice_keeps_their_types(spark):
    from wardstat.schema import STAR_SCHEMAS

    db = f"create_{uuid.uuid4().hex[:8]}"
    location = f"{shared_dir(spark)}/tests/{db}"
    star.create_star_tables(spark, db, location)
    star.create_star_tables(spark, db, location)
    for table, schema in STAR_SCHEMAS.items():
        got = [(f.name, f.dataType) for f in spark.table(f"{db}.{table}").schema.fields]
        assert got == [(f.name, f.dataType) for f in schema.fields]
