"""Tests that every query with a SQL equivalent returns the same rows and types as that SQL."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tallyhall.queries import get_query_catalog
from tallyhall.queries.sql import has_sql
from tests.support import (
    NO_AUTO_BROADCAST_CONF,
    assert_matches_sql,
    get_physical_plan,
    written_plans,
)

QUERIES = get_query_catalog()
SAMPLE = "sample exports"
AWKWARD = "odd rows with large plans"

FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not [
        op for op in FORBIDDEN_PLAN_OPERATORS if op in get_physical_plan(result_df)
    ]
    assert_matches_sql(result_df, data_dir, name)


@pytest.fixture(scope="module")
def writes():
    with written_plans() as recorded_writes:
        yield recorded_writes


@pytest.fixture(scope="module")
def checks(request, spark, small_dir, awkward_dir, writes):
    """Yield futures for the selected checks, run concurrently as they mostly wait on small data."""
    no_broadcast_spark = spark.newSession()
    for key, value in NO_AUTO_BROADCAST_CONF.items():
        no_broadcast_spark.conf.set(key, value)
    inputs = {SAMPLE: (spark, small_dir), AWKWARD: (no_broadcast_spark, awkward_dir)}
    selected = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (data, name): pool.submit(check, *inputs[data], name) for data, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(filter(has_sql, QUERIES)))
@pytest.mark.parametrize("data", [SAMPLE, AWKWARD])
def test_query_matches_reference_sql(checks, data, name):
    checks[data, name].result()


def test_write_plans_contain_no_forbidden_operators(checks, writes):
    wait(checks.values())
    assert not [
        (path, op)
        for path, plan in writes
        for op in FORBIDDEN_PLAN_OPERATORS
        if op in plan
    ]
