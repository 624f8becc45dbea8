"""Test that every query with an exact result matches its reference SQL statement."""

import pytest

from airtally.cli import QUERIES
from airtally.operators import skew
from airtally.plans.sql import list_sql_queries, build_statement
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_sample_tables(spark, sample, name):
    assert_matches_sql(
        QUERIES[name](spark, sample.folder), build_statement(name), sample.folder
    )


# test_streams.py covers the streaming queries on the edge-case (`rough`) tables, with multiple batches and a restart.
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in list_sql_queries()
        if not QUERIES[name].__module__.endswith("streams")
    ],
)
def test_query_matches_sql_on_edge_case_tables(spark, rough, name):
    assert_matches_sql(
        QUERIES[name](spark, rough.folder), build_statement(name), rough.folder
    )


@pytest.mark.parametrize(
    "name", ["linked_order_groups", "failure_bursts_stream", "request_outcomes_stream"]
)
def test_query_matches_sql_with_salted_hot_key(spark, rough, monkeypatch, name):
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 3)
    assert_matches_sql(
        QUERIES[name](spark, rough.folder), build_statement(name), rough.folder
    )
