"""Tests that each query with reference SQL returns exactly the same rows as that SQL."""

from contextlib import nullcontext

import pytest

from riskloom.queries import all_queries, get_reference_sql
from tests.support import (
    assert_same_rows,
    large_table_paths,
    physical_plan,
    run_sql,
    run_in_parallel,
)

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if get_reference_sql(query)
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def outcome(spark, request):
    """Return the data directory and each query's plan and rows. ``awkward_dir`` uses the large-table code paths."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(query):
        result = query(spark, data_dir)
        return physical_plan(result), result.toArrow()

    with large_table_paths(spark) if request.param == "awkward_dir" else nullcontext():
        return data_dir, run_in_parallel(run_query, QUERIES_WITH_SQL)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_cross_join(outcome, query):
    data_dir, futures = outcome
    plan, actual = futures[query].result()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert_same_rows(actual, run_sql(get_reference_sql(query), data_dir))
