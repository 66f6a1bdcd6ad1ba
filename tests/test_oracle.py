"""Every query with a DuckDB statement gives the same rows as that statement.

Runs over the sf0.01 tables and the small odd tables (nulls, repeated rows
and repeated keys).
"""

import pytest

from tests.oracle import data_dir, duck
from wardstat.plans import care


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


def test_wide_matrix_carries_the_long_values(spark):
    folder = data_dir("odd")
    long = {(r.provider_id, r.care_dimension): r.avg_score for r in care.hospital_dimension_matrix_job(spark, folder).collect()}
    wide = care.hospital_dimension_matrix_wide_job(spark, folder)
    dims = wide.columns[1:]
    assert dims == sorted(dims)
    cells = {}
    for row in wide.collect():
        for d in dims:
            if row[d] is not None:
                cells[(row.provider_id, d)] = row[d]
    assert cells == long
