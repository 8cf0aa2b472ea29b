"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from marquee.jobs import ingest_sql, tables_sql
from marquee.jobs import reports_sql as report_job_sql
from marquee.plans import (
    general_sql,
    listings_sql,
    network_sql,
    partners_sql,
    people_sql,
    quality_sql,
    ratings_sql,
    reports_sql,
    trends_sql,
    vocabulary_sql,
)
from marquee.queries import discover_queries
from marquee.streaming import results_sql
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()


def collect_sql_statements(*modules):
    return {
        name: getattr(module, name.upper())
        for name in QUERIES
        for module in modules
        if hasattr(module, name.upper())
    }


STANDARD_SQL = collect_sql_statements(
    listings_sql, reports_sql, general_sql, ingest_sql, report_job_sql
)
EXTENDED_SQL = collect_sql_statements(
    network_sql,
    partners_sql,
    people_sql,
    quality_sql,
    ratings_sql,
    trends_sql,
    vocabulary_sql,
    tables_sql,
    results_sql,
)


@pytest.mark.parametrize("name", STANDARD_SQL | EXTENDED_SQL)
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), (STANDARD_SQL | EXTENDED_SQL)[name], odd_dir
    )


@pytest.mark.parametrize("name", STANDARD_SQL)
def test_query_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), STANDARD_SQL[name], small_dir)
