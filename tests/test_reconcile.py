"""The reconciliation agrees with the two sources that it compares."""

import pytest

from tests.oracle import data_dir
from wardstat.plans.cleaning import report_base_csv_job
from wardstat.plans.reconcile import reconcile_sources_job
from wardstat.plans.star import report_base_rebuilt_star_job


@pytest.mark.parametrize("scale", ["odd"])
def test_both_sources_add_up(spark, scale):
    found = {r.provider_id: r for r in reconcile_sources_job(spark, data_dir(scale)).collect()}
    csv_rows, star_rows = report_base_csv_job(spark, data_dir(scale)).collect(), report_base_rebuilt_star_job(spark, data_dir(scale)).collect()
    star_name = {r.provider_id: r.hospital_name for r in star_rows}
    assert set(found) == {r.provider_id for r in csv_rows}
    for provider, r in found.items():
        csv = [x for x in csv_rows if x.provider_id == provider]
        star = [x for x in star_rows if x.provider_id == provider]
        reach = [x for x in csv if x.completed_surveys is not None and None not in (x.provider_id, x.measure_id, x.county_name)]
        assert (r.csv_rows, r.star_rows) == (len(csv), len(star)) and r.csv_rows == r.star_rows + r.unparsed_rows + r.unlinked_rows
        assert r.unparsed_rows == sum(x.completed_surveys is None for x in csv)
        assert r.renamed_rows == sum(x.hospital_name != star_name.get(provider) for x in reach)
        assert r.csv_surveys == pytest.approx(sum(x.completed_surveys or 0 for x in csv))
        assert r.star_surveys == pytest.approx(sum(x.completed_surveys for x in star))
