"""Tests that sketch estimates stay within their error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from storyhour.operators import sketches
from storyhour.operators.relational import union_all
from storyhour.queries import estimates
from storyhour.sources.scratch import materialize
from tests.support import run_sql, values

DATASET_FIXTURES = ["awkward_dir", "large_sample_dir", "empty_dir"]


@pytest.mark.parametrize("season", DATASET_FIXTURES)
def test_approx_unique_readers_within_tolerance_at_every_level(spark, request, season):
    data_dir = request.getfixturevalue(season)
    groups = defaultdict(list)
    for row in run_sql(data_dir, "fact_sessions").to_pylist():
        branch = row["branch_id"]
        month = row["partition_dt"][:7]
        if row["child_id"] is not None:
            groups["branch_month", branch, month].append(row["child_id"])
            groups["branch", branch, None].append(row["child_id"])
            groups["month", None, month].append(row["child_id"])
            groups["all", None, None].append(row["child_id"])
    estimated = values(estimates.approx_unique_readers(spark, data_dir))
    assert {row[:3]: row[3] for row in estimated} == {
        key: len(ids) for key, ids in groups.items()
    }
    for row in estimated:
        exact_readers = len(set(groups[row[:3]]))
        assert abs(row[4] - exact_readers) <= 0.05 * exact_readers


def test_reader_sketch_size_does_not_grow_with_cardinality(spark):
    sessions = spark.range(500_000).selectExpr(
        "string(id) AS child_id",
        "if(id < 20000, 'busy', 'far busier') AS branch_id",
        "'2024-03-01' AS partition_dt",
    )
    summaries = sketches.reader_summaries(sessions)
    register_bytes, header_bytes = 2**13, 40
    assert [len(sketch) for sketch in values(summaries, "readers")] == [
        register_bytes + header_bytes
    ] * 2
    overall = sketches.approx_unique_readers(summaries).filter("level = 'all'").first()
    assert overall.approx_readers == pytest.approx(500_000, rel=0.05)


@pytest.mark.parametrize("season", DATASET_FIXTURES)
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, season):
    data_dir = request.getfixturevalue(season)
    groups = defaultdict(list)
    for row in run_sql(data_dir, "fact_sessions").to_pylist():
        if row["minutes_read"] is not None:
            groups[row["branch_id"], row["partition_dt"][:7]].append(
                row["minutes_read"]
            )
    estimated = estimates.approx_minutes_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(groups)
    for row in estimated:
        minutes = sorted(groups[row.branch_id, row.month])
        count = len(minutes)
        tolerance = 0.01 * len(minutes) + 1
        assert (row.sessions, row.min_minutes, row.max_minutes) == (
            count,
            minutes[0],
            minutes[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(minutes, value) + 1
            max_rank = bisect_right(minutes, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_popular_books(estimated, exact_counts: Counter) -> None:
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    rows_by_key = {(row.month, row.book_key): row for row in estimated.collect()}
    assert set(rows_by_key) >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_totals[key[0]]
    }
    for key, row in rows_by_key.items():
        assert row.month_entries == monthly_totals[row.month]
        assert exact_counts[key] >= 0.003 * row.month_entries
        assert abs(row.approx_entries - exact_counts[key]) <= 0.002 * row.month_entries


@pytest.mark.parametrize("season", DATASET_FIXTURES)
def test_approx_popular_books_within_error_bounds(spark, request, season):
    data_dir = request.getfixturevalue(season)
    bridge = run_sql(data_dir, "fact_session_books").select(
        ["partition_dt", "book_key"]
    )
    exact_counts = Counter(
        (row["partition_dt"][:7], row["book_key"]) for row in bridge.to_pylist()
    )
    assert_popular_books(estimates.approx_popular_books(spark, data_dir), exact_counts)


def test_approx_popular_books_when_cardinality_exceeds_sketch_capacity(spark):
    bridge = spark.range(0, 200_000, 1, 16).selectExpr(
        "'2024-03-01' AS partition_dt",
        "string(if(id % 2 = 0, id, -int(sqrt(pmod(hash(id), 10000))))) AS book_key",
    )
    exact_counts = Counter(
        ("2024-03", key) for key in bridge.toArrow()["book_key"].to_pylist()
    )
    batch_summaries = [
        sketches.book_summaries(batch)
        for batch in bridge.randomSplit([1.0, 2.0], seed=1)
    ]
    merged = sketches.merge_book_sketches(
        materialize(union_all(batch_summaries), "book-summaries")
    )
    for summaries in (sketches.book_summaries(bridge), merged):
        assert_popular_books(sketches.approx_popular_books(summaries), exact_counts)
