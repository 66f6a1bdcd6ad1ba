"""The repaired star against plain Python over the same rows, and a second repair that changes nothing."""

import pytest

from tests.oracle import canon, data_dir
from wardstat.plans.repair import FACT, KEYS, NUMBERED, QUARANTINE, repair_star
from wardstat.schema import STAR_SCHEMAS, STAR_TABLES
from wardstat.sources.warehouse import read_loaded_star


def _repaired(tables):
    """Expected rows of each table, from lists of tuples."""
    moved, out = {}, {}
    for name, key in KEYS.items():
        at = STAR_SCHEMAS[name].names.index(key)
        order = lambda row: [(v is None, v if v is not None else 0) for v in row]
        kept = {}
        for row in sorted(tables[name], key=order):
            kept.setdefault(row[at], row)
        if name == "dim_hospital_details":
            kept = {k: (r[0], moved["county_id"].get(r[1]), *r[2:]) for k, r in kept.items()}
        smallest = {}
        for k, row in kept.items():
            rest = row[1:] if name in NUMBERED else row
            smallest[rest] = min(k, smallest.get(rest, k))
        moved[key] = {k: smallest[row[1:] if name in NUMBERED else row] for k, row in kept.items()}
        out[name] = [row for k, row in kept.items() if moved[key][k] == k]
    good, bad = set(), []
    for row in tables[FACT]:
        keys = dict(zip(("county_id", "hospital_id", "measure_id", "survey_id"), row[:4], strict=True))
        unmatched = [k for k in KEYS.values() if keys[k] is not None and keys[k] not in moved[k]]
        if unmatched:
            bad.append((*row, unmatched))
        else:
            good.add((*[moved[k].get(v) for k, v in keys.items()], *row[4:]))
    return out | {FACT: list(good), QUARANTINE: bad}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _read(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}") for t in STAR_TABLES}


def _check(spark, tables, folder):
    counts = repair_star(tables, folder).orderBy("position").collect()
    given = {t: _rows(df) for t, df in tables.items()}
    expected = _repaired(given)
    for c, (name, rows) in zip(counts, expected.items(), strict=True):
        assert canon(_rows(spark.read.parquet(f"{folder}/{name}"))) == canon(rows), name
        assert (c.rows_before, c.rows_after) == (len(given.get(name, [])), len(rows))
    again = repair_star(_read(spark, folder), f"{folder}/again").collect()
    assert all(c.rows_before == c.rows_after for c in again)
    for name in STAR_TABLES:
        assert canon(_rows(spark.read.parquet(f"{folder}/again/{name}"))) == canon(expected[name])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_tables(spark, tmp_path, scale):
    _check(spark, read_loaded_star(spark, data_dir(scale)), str(tmp_path))


def test_every_fault_at_once(spark, tmp_path):
    # A made-up star: repeated keys, twins under several ids, null texts, dangling and null keys.
    rows = {
        "dim_county_details": [(3, "A", "AL", None, "1"), (2, "A", "AL", None, "1"), (2, "B", "AL", "X", "1"), (5, None, None, None, None), (4, None, None, None, None)],
        "dim_hospital_details": [("h1", 3, "ONE", None, None), ("h1", None, "ONE", "X", None), ("h2", 99, "TWO", None, None), ("h3", 5, "ONE", None, None)],
        "dim_measure_details": [("m1", None, None), ("m1", None, None)],
        "dim_survey_details": [(1, "q", "a", None), (7, "q", "a", None), (8, "q", "A", None)],
        FACT: [(c, h, "m1", s, 5, None, None, None, None, None, None) for c, h, s in [(3, "h1", 7), (2, "h1", 1), (2, "h1", 8), (99, "h9", 1), (None, None, None), (None, None, None)]],
    }
    _check(spark, {t: spark.createDataFrame(r, STAR_SCHEMAS[t]) for t, r in rows.items()}, str(tmp_path / "full"))
    assert spark.read.parquet(str(tmp_path / "full" / QUARANTINE)).first().unmatched == ["county_id", "hospital_id"]
    _check(spark, {t: spark.createDataFrame([], STAR_SCHEMAS[t]) for t in rows}, str(tmp_path / "empty"))
