"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from feewright.cli import get_all_queries
from tests.support.compare import assert_matches_sql, get_query_plan, load_query_sql

WITH_SQL = [name for name in get_all_queries() if load_query_sql(name)]
NON_EMPTY_QUERIES = [
    "payment_run_from_ledger",
    "payment_notice",
    "run_control_totals",
    "ledger_profile",
    "study_cost_rollup",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_data, capsys, name):
    result = get_all_queries()[name](spark, small_data)
    plan = get_query_plan(result, capsys)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_matches_sql(result, load_query_sql(name), small_data)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_skewed_edge_case_data(spark, awkward_data, tiny_slices, name):
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_data), load_query_sql(name), awkward_data
    )


@pytest.mark.parametrize("name", NON_EMPTY_QUERIES)
def test_returns_fixed_rows_on_empty_input(spark, empty_data, name):
    assert_matches_sql(
        get_all_queries()[name](spark, empty_data), load_query_sql(name), empty_data
    )
