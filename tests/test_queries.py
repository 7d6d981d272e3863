"""Tests for catalog queries against their reference SQL and on empty tables."""

import re

import pytest

from cablake.queries.catalog import QUERIES
from cablake.queries.sql import list_sql_queries, load_statement
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

# Expected row counts for queries that list their measures, penalties or schemas even on empty input.
ROWS_WITHOUT_INPUT = {
    "feature_correlations": 12,
    "robust_fare_fit": 1,
    "schema_differences": 34,
    "stream_refit_fare_model": 1,
    "tune_fare_penalty": 5,
}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, tables, name):
    result = QUERIES[name](spark, tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_same_rows(result, run_sql(load_statement(name), tables))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_tables, name):
    assert len(QUERIES[name](spark, empty_tables).collect()) == ROWS_WITHOUT_INPUT.get(
        name, 0
    )
