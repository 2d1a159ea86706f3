"""Tests that every query with a SQL equivalent matches DuckDB on edge-case data."""

from functools import partial

import pytest

from panelrisk.cli.reports import discover_queries
from panelrisk.queries import (
    checks_sql,
    mart_sql,
    monitoring_sql,
    panel_sql,
    preparation_sql,
    scorecard_sql,
    standing_sql,
)
from tests.support import assert_matches_sql, started

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        checks_sql,
        mart_sql,
        monitoring_sql,
        panel_sql,
        preparation_sql,
        scorecard_sql,
        standing_sql,
    )
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(awkward):
    def compare(name):
        result_df = QUERIES[name](awkward.spark, awkward.path)
        assert_matches_sql(result_df, SQL_STATEMENTS[name], awkward.path)

    with started({name: partial(compare, name) for name in SQL_STATEMENTS}) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
