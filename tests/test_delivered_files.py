"""Delivered CSV files against Python's CSV reader, and files that must be refused."""

import csv
import datetime as dt
import io

import pytest

from tests.oracle import canon
from wardstat.schema import CSV_HEADERS
from wardstat.sources.delivered import delivered_rows
from wardstat.sources.extract import as_raw_extract

HEADERS = list(CSV_HEADERS)
AT = dt.datetime(2022, 1, 5)


def _files(spark, contents):
    return spark.createDataFrame([(f"f{i}.csv", AT, c) for i, c in enumerate(contents)], "source_file string, received_at timestamp, content string")


def _by_csv(spark, files):
    """The same rows from Python's reader, as a raw extract."""
    rows = []
    for f in files.collect():
        header, *records = [r for r in csv.reader(io.StringIO(f.content, newline="")) if r]
        for i, record in enumerate(records):
            named = {CSV_HEADERS[h]: v for h, v in zip(header, record, strict=False) if h in CSV_HEADERS}
            rows.append({"source_file": f.source_file, "record_no": i + 1, "received_at": f.received_at} | {c: named.get(c) for c in CSV_HEADERS.values()})
    types = "source_file string, record_no long, received_at timestamp, " + ", ".join(f"{c} string" for c in CSV_HEADERS.values())
    return as_raw_extract(spark.createDataFrame([tuple(r.values()) for r in rows], types))


def test_quotes_line_breaks_and_backslashes(spark):
    # Made-up values that try the quoting rules.
    odd = ["", "plain", 'a "b" c', '"', '""', "a,b", "line\nbreak", "cr\r\nlf", "back\\", '\\"', "\\", ",", "\n", '"",""\n', " spaced ", "é ", "x" * 50_000, '"' * 30_001]
    contents = []
    for i, end in enumerate(["\n", "\r\n"]):
        out = io.StringIO(newline="")
        order = HEADERS[7 * i :] + HEADERS[: 7 * i]
        writer = csv.writer(out, lineterminator=end)
        writer.writerows([order] + [[odd[(r + c) % len(odd)] for c in range(len(order))] for r in range(len(odd))])
        contents += [out.getvalue(), out.getvalue().removesuffix(end)]
    contents.append("\ufeff" + ",".join(HEADERS) + "\n\n1,2\n" + ",".join(["x"] * 40) + "\n")
    contents.append(",".join(HEADERS))
    files = _files(spark, contents)
    found = delivered_rows(files).collect()
    expected = _by_csv(spark, _files(spark, [c.removeprefix("\ufeff") for c in contents])).collect()
    assert canon(found) == canon(expected) and len(found) == 4 * len(odd) + 2
