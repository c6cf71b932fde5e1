"""Tests that every report and job with a SQL definition matches that definition's rows and schema exactly."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rxbeat.catalog import CATALOG
from rxbeat.definitions import has_definition
from tests.compare import assert_same_rows, run_reference_query, get_query_plan

# Maps each dataset fixture to the Spark session fixture it runs on.
SESSIONS = {"sample": "spark", "awkward": "at_scale", "silent": "spark"}


def _assert_matches_reference(spark, folder, name):
    result = CATALOG[name](spark, folder)
    assert_same_rows(result, run_reference_query(folder, name))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result)
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        spark = request.getfixturevalue(SESSIONS[case["data"]])
        folder = request.getfixturevalue(case["data"])
        futures[case["data"], case["name"]] = pool.submit(
            _assert_matches_reference, spark, folder, case["name"]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in CATALOG if has_definition(name)])
@pytest.mark.parametrize("data", list(SESSIONS))
def test_matches_sql_definition(comparisons, data, name):
    comparisons[data, name].result()
