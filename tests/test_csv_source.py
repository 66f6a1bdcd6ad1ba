"""The CSV reader takes delivered files as the source writes them."""

import os
import tempfile

import pytest

from wardstat.plans.cleaning import clean_extract
from wardstat.schema import CSV_HEADERS, RAW_EXTRACT_SCHEMA
from wardstat.sources.extract import read_extract_csv


def _csv_line(values):
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif any(ch in v for ch in ',"\n'):
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


def test_quoted_line_breaks_and_tokens(spark):
    # Made-up delivery: a location spanning lines, a name with a doubled
    # quote and comma, a count cell 'NA', and headers in a shuffled order.
    headers = list(CSV_HEADERS)[::-1]
    rec1 = {h: "x" for h in headers}
    rec1.update({
        "Provider ID": "010001",
        "Hospital Name": 'ST "MARY", NORTH',
        "Location": "1 MAIN ST\nTOWN, AL 01000\n(1.0, 2.0)",
        "Number of Completed Surveys": "NA",
        "Survey Response Rate Percent": " 45 ",
        "Measure Start Date": "04/01/2015",
    })
    rec2 = dict(rec1, **{"Provider ID": "010002", "Location": "2 MAIN ST", "Number of Completed Surveys": "300"})
    folder = tempfile.mkdtemp(prefix="wardstat-csv-")
    path = os.path.join(folder, "patient_survey_2015.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(_csv_line(headers) + "\n")
        for rec in (rec1, rec2):
            f.write(_csv_line([rec[h] for h in headers]) + "\n")
    raw = read_extract_csv(spark, folder)
    assert raw.schema.fieldNames() == RAW_EXTRACT_SCHEMA.fieldNames()
    rows = sorted(raw.collect(), key=lambda r: r.record_no)
    assert [(r.source_file, r.record_no, r.provider_id) for r in rows] == [
        ("patient_survey_2015.csv", 1, "010001"),
        ("patient_survey_2015.csv", 2, "010002"),
    ]
    assert rows[0].hospital_name == 'ST "MARY", NORTH'
    assert rows[0].location == "1 MAIN ST\nTOWN, AL 01000\n(1.0, 2.0)"
    typed = {r.provider_id: r for r in clean_extract(raw).collect()}
    assert typed["010001"].completed_surveys is None
    assert typed["010002"].completed_surveys == 300.0
    assert typed["010001"].response_rate == 45.0
    assert str(typed["010001"].measure_start_date) == "2015-04-01"


def test_split_files_number_records_in_file_order(spark):
    # Made-up delivery large enough to be read in several splits.
    headers = list(CSV_HEADERS)
    folder = tempfile.mkdtemp(prefix="wardstat-csv-")
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(_csv_line(headers) + "\n")
        for i in range(3000):
            rec = {h: "x" * 40 for h in headers}
            rec["Provider ID"] = str(i)
            f.write(_csv_line([rec[h] for h in headers]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        assert spark.read.option("header", True).csv(folder).rdd.getNumPartitions() > 1
        raw = read_extract_csv(spark, folder, multi_line=False)
        got = [(r.record_no, r.provider_id) for r in raw.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == [(i + 1, str(i)) for i in range(3000)]


def test_files_are_read_by_column_name(spark):
    # Made-up deliveries whose columns are in opposite order; one lacks a footnote and has a column of its own.
    folder = tempfile.mkdtemp(prefix="wardstat-csv-")
    first = list(CSV_HEADERS)
    second = [h for h in first[::-1] if h != "Answer Percent Footnote"] + ["Hospital Type"]
    for name, headers in (("a.csv", first), ("b.csv", second)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(_csv_line(headers) + "\r\n" + _csv_line([f"{h} of {name}" for h in headers]) + "\r\n")
    rows = {r.source_file: r for r in read_extract_csv(spark, folder).collect()}
    for name, row in rows.items():
        assert (row.provider_id, row.location, row.record_no) == (f"Provider ID of {name}", f"Location of {name}", 1)
    assert rows["b.csv"].answer_percent_footnote is None and len(rows) == 2
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("City,State\nx,y\n")
    with pytest.raises(ValueError, match="Provider ID"):
        read_extract_csv(spark, folder)
