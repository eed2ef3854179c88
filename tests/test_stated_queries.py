"""Tests that every query with reference SQL returns the same rows as that SQL."""

import pytest

from tests.support import assert_same_rows, run_sql, get_queries_with_reference_sql

QUERIES = get_queries_with_reference_sql()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_on_edge_case_tables(spark, awkward, name):
    query, sql = QUERIES[name]
    assert_same_rows(query(spark, awkward.folder), run_sql(sql, awkward.folder))


@pytest.mark.parametrize(
    "name",
    [
        "feature_build_job",
        "csv_event_ingest",
        "label_audit",
        "payload_fields",
        "search_leaderboard",
    ],
)
def test_query_matches_reference_sql_on_sample_tables(spark, larger_sample, name):
    query, sql = QUERIES[name]
    assert_same_rows(
        query(spark, larger_sample.folder), run_sql(sql, larger_sample.folder)
    )
