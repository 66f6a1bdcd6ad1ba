"""Plan checks: no Python evaluation, no single-partition window over raw rows.

With adaptive execution off the physical plan is fixed, so its tree can be
walked. A window with no partition key gathers its input in one task; that
is only acceptable over results that are small by construction, so the
input of every such window must come from an aggregate or a limit, not
straight from a scan.
"""

import pytest

from tests.oracle import data_dir
from wardstat.plans import care, response_rates

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SMALL_INPUTS = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject",
                "GlobalLimit", "LocalLimit", "CollectLimit", "Window")
PASS_THROUGH = ("Project", "Filter", "Sort", "Exchange", "ShuffleExchange", "WholeStageCodegen",
                "InputAdapter", "ColumnarToRow", "BroadcastHashJoin", "SortMergeJoin", "BroadcastExchange",
                "Union", "Expand", "Generate")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)
    subqueries = node.subqueries()
    for i in range(subqueries.size()):
        yield from _walk(subqueries.apply(i))


def _feeds_from_small(node) -> bool:
    """Every path below ``node`` meets an aggregate or limit before a scan."""
    for child in _children(node):
        name = child.nodeName()
        if any(name.startswith(s) for s in SMALL_INPUTS):
            continue
        if "Scan" in name or "RDD" in name:
            return False
        if not _feeds_from_small(child):
            return False
    return True


def _check_plan(df, name):
    plan = df._jdf.queryExecution().executedPlan()
    for node in _walk(plan):
        node_name = node.nodeName()
        assert not any(p in node_name for p in PYTHON_NODES), f"{name}: Python node {node_name}"
        if node_name == "Window" and node.partitionSpec().isEmpty():
            assert _feeds_from_small(node), f"{name}: single-partition window over raw rows"


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "job",
    [
        response_rates.approx_median_response_rate_job,
        response_rates.approx_response_rate_summary_job,
        care.hospital_dimension_matrix_wide_job,
    ],
)
def test_plan_shape_of_queries_without_statements(static_plans, job):
    _check_plan(job(static_plans, data_dir("sf0.001")), job.__name__)
