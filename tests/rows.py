"""Small hand-made extract rows for edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from wardstat.schema import RAW_EXTRACT_SCHEMA, SURVEY_COLUMNS

BASE_TIME = dt.datetime(2021, 1, 1, 0, 0, 0)


def raw_rows(spark, records: list[dict]):
    """A raw extract DataFrame; each record gives the fields it cares about.

    Records are numbered in list order within file 'f1.csv' unless they name
    their own source_file, record_no or received_at.
    """
    out = []
    for i, rec in enumerate(records):
        row = {c: None for c in SURVEY_COLUMNS}
        row.update(
            source_file=rec.get("source_file", "f1.csv"),
            record_no=rec.get("record_no", i + 1),
            received_at=rec.get("received_at", BASE_TIME),
        )
        for k, v in rec.items():
            if k in SURVEY_COLUMNS:
                row[k] = v
        out.append(tuple(row[f.name] for f in RAW_EXTRACT_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_EXTRACT_SCHEMA)


def hospital(provider_id="0001", name="ALPHA HOSPITAL", city="TOWN", state="AL", county="NORTH", **more):
    rec = dict(
        provider_id=provider_id,
        hospital_name=name,
        city=city,
        state=state,
        county_name=county,
        zip_code="01000",
        completed_surveys="300",
        response_rate="25",
        measure_id="H_X_P",
        question="Some question - share of patients",
        answer_description="Some answer",
    )
    rec.update(more)
    return rec


def write_inbox(spark, files: list[list[dict]], inbox: str, scratch: str) -> None:
    """Write each list of records as one Parquet file in ``inbox``, oldest first.

    File i gets its own source_file name and received_at, and a modification
    time that puts it after file i-1, as arriving deliveries would.
    """
    import os
    import time

    os.makedirs(inbox, exist_ok=True)
    start = time.time() - 100 * (len(files) + 1)
    for i, recs in enumerate(files):
        stamped = [
            dict(r, source_file=f"part_{i:03d}.csv", received_at=BASE_TIME + dt.timedelta(days=i), record_no=j + 1)
            for j, r in enumerate(recs)
        ]
        out = os.path.join(scratch, f"file{i:03d}")
        raw_rows(spark, stamped).coalesce(1).write.parquet(out)
        part = next(p for p in sorted(os.listdir(out)) if p.startswith("part-"))
        target = os.path.join(inbox, f"{i:03d}.parquet")
        os.replace(os.path.join(out, part), target)
        os.utime(target, (start + 100 * i, start + 100 * i))
