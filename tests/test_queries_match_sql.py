"""Check that each query with a SQL equivalent returns the same results as its reference SQL."""

from importlib import import_module

import pytest

from meterlake.queries import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(QUERIES[name](spark, small_data), STATEMENTS[name], small_data)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data_with_large_table_plans(
    spark, awkward_data, as_if_huge, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), STATEMENTS[name], awkward_data
    )
