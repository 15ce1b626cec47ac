"""Check that each query with a SQL specification returns exactly the same columns and rows as that SQL."""

import inspect

import pytest

from lineloom.queries import all_queries
from tests.support import assert_matches_sql, get_data_dir

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_shared_tables(spark, query, sql):
    assert_matches_sql(
        query(spark, get_data_dir("sf0.001")), get_data_dir("sf0.001"), sql
    )


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
