"""Test that every query with an exact result matches its reference SQL."""

from __future__ import annotations

from importlib.resources import files

import pytest

from storyhour.cli import discover_queries
from storyhour.queries import sql
from tests.support import assert_same_rows, run_sql

# Queries whose reference SQL has a different name, usually that of their batch counterpart.
REFERENCE_SQL_NAMES = {
    "daily_build": "build_inventory",
    "daily_build_restart": "monthly_rankings",
    "silver_star_build": "sessions_with_books",
    "operations_overview_sql": "operations_overview",
    "sessions_incremental_merge": "fact_sessions",
    "session_books_backfill": "fact_session_books",
    "stream_event_ingest": "ingest_totals",
    "stream_bronze_health": "bronze_health_daily",
    "stream_fact_sessions": "fact_sessions",
    "stream_book_tables": "book_usage",
    "stream_branch_daily": "branch_daily",
    "stream_visit_pairing": "visit_status",
    "stream_anomaly_flags": "anomaly_flags",
    "stream_leaderboard": "leaderboard_top_ten",
}
QUERIES = discover_queries()
EXACT_QUERIES = [
    name
    for name in QUERIES
    if name in REFERENCE_SQL_NAMES or (files(sql) / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("season", ["awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, season, name):
    data_dir = request.getfixturevalue(season)
    expected = run_sql(data_dir, REFERENCE_SQL_NAMES.get(name, name))
    assert expected.num_rows > 0 or season == "empty_dir"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
