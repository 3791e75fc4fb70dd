"""Test that each query with a SQL definition matches its result, with no cross joins or Python UDFs in the plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickledger.queries.catalog import QUERIES
from clickledger.queries.definitions import load_sql_definition, has_sql_definition
from tests.support import (
    CLUSTER_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
    sample_dir,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single query on small inputs leaves most cores idle."""
    data_dirs = {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        cluster_like_session.conf.set(key, value)

    def compare(name, data):
        result = QUERIES[name](
            cluster_like_session if data == "awkward" else spark, data_dirs[data]
        )
        row_count = assert_matches_sql(
            result, load_sql_definition(name), data_dirs[data]
        )
        assert row_count or data == "empty"
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
            get_physical_plan(result),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
