"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from barledger.named_queries import named_queries
from barledger.sql_equivalents import STATEMENTS
from tests.support import assert_same_rows, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & STATEMENTS.keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_data(spark, sample_dir, name):
    assert_same_rows(QUERIES[name](spark, sample_dir), run_sql(sample_dir, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
