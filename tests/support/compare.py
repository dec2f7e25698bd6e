"""Compare a DataFrame with expected rows or a DuckDB query result."""

import sys

import duckdb
import pytest

from feewright.cli import get_all_queries
from feewright.sources.tables import TABLE_SCHEMAS, table_path


def load_query_sql(query_name):
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(
        sys.modules[get_all_queries()[query_name].__module__],
        f"{query_name.upper()}_SQL",
        None,
    )


def assert_rows_equal(actual_df, expected):
    """Assert that the rows match in any order, comparing floats with a small relative tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(map(tuple, actual_df.collect()), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    assert actual_rows == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]


def assert_matches_sql(actual_df, sql, data_dir):
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        expected = conn.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
