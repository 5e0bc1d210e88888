"""Check that every query with reference SQL matches DuckDB's result for that SQL."""

import inspect

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.running import run_concurrently
from txnrisk.queries.catalog import all_queries

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def compare_all(spark, data_dir: str) -> dict:
    def compare_and_count_rows(name: str) -> int:
        expected = run_sql(SQL[name], data_dir)
        assert_same_rows(QUERIES[name](spark, data_dir), expected)
        return expected.num_rows

    return run_concurrently(compare_and_count_rows, SQL)


@pytest.fixture(scope="module")
def on_shared_tables(spark, small_data):
    return compare_all(spark, small_data)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_data):
    return compare_all(spark, empty_data)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_shared_tables(on_shared_tables, name):
    assert on_shared_tables[name].result() > 0


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
