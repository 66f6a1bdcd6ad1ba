"""Helpers that run DuckDB SQL over the same tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "survey_extract",
    "loaded_county",
    "loaded_hospital",
    "loaded_measure",
    "loaded_survey",
    "loaded_fact",
]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in con.sql(sql).fetchall()]


def assert_same(df, con, sql: str, places: int = 6, ordered: bool = False) -> int:
    """Spark DataFrame and DuckDB query give the same rows (as multisets)."""
    ours = spark_rows(df, places)
    theirs = duck_rows(con, sql, places)
    if ordered:
        assert ours == theirs, _diff(Counter(ours), Counter(theirs))
    else:
        a, b = Counter(ours), Counter(theirs)
        assert a == b, _diff(a, b)
    return len(ours)


def _diff(a: Counter, b: Counter) -> str:
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return f"only in spark: {only_a}\nonly in duckdb: {only_b}"


def canon(rows, places: int = 9) -> list[tuple]:
    """Rows as tuples in a fixed order that tolerates nulls; floats rounded."""
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)
