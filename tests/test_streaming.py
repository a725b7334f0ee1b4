"""Tests for streaming jobs: per-batch output, corrections and mid-batch failure recovery."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storyhour.queries import streams
from storyhour.sources import paths
from storyhour.sources.tables import LoadLog, Table
from storyhour.streaming.books import BookTables
from storyhour.streaming.events import BronzeHealth, EventDedup
from storyhour.streaming.job import read_event_stream
from storyhour.streaming.leaderboard import LiveLeaderboard
from storyhour.streaming.replay import replay
from storyhour.streaming.sessions import (
    AnomalyFlags,
    BranchDaily,
    FactSessions,
    VisitPairing,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_book,
    checkin,
    checkout,
    list_data_files,
    make_dataframe,
    inject_failure,
    make_events_df,
    read_table,
    values,
)

FIRST = "2024-03-01"
SECOND = "2024-03-02"
LATE = "2024-05-20"


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands events as one file and resumes a job until it has caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_and_run(job, *events):
        if events:
            pq.write_table(
                make_arrow_table("bronze_checkouts_raw", events),
                landing_dir / uuid4().hex,
            )
        job.start(read_event_stream(spark, str(landing_dir))).awaitTermination()

    return land_and_run


@pytest.fixture
def branches(spark):
    return make_dataframe(spark, "dim_branches", [("b1", "Hill", "North", "East")])


def test_dedup_emits_each_event_exactly_once(spark, awkward_dir):
    arrival_dates = defaultdict(set)
    for event in read_table(awkward_dir, "bronze_checkouts_raw"):
        event_id = (event["envelope"] or {}).get("event_id")
        if event_id is not None:
            session_id = (event["payload"] or {}).get("session_id")
            arrival_dates[event_id, event["event_type"], session_id].add(event["dt"])
    emitted_rows = values(streams.stream_event_dedup(spark, awkward_dir))
    assert len(emitted_rows) == len(arrival_dates)
    assert {row[:3] for row in emitted_rows} == set(arrival_dates)
    assert all(row[3] in arrival_dates[row[:3]] for row in emitted_rows)


def test_dedup_retries_failed_batch_without_loss_or_duplicates(
    spark, store, deliver, monkeypatch
):
    job = EventDedup(spark, store)
    null_id_event = checkout("n", event_id=None)
    deliver(job, checkout("a"), checkout("a"), null_id_event)
    inject_failure(monkeypatch, LoadLog, "append", after_calls=1)
    with pytest.raises(StreamingQueryException):
        deliver(job, checkout("a", dt=LATE), checkout("b"), null_id_event)
    deliver(job)
    assert_same_rows(
        job.events.read().drop("load_id"),
        make_events_df(spark, [checkout("a"), checkout("b")]),
    )
    assert_same_rows(
        job.unidentified.read().drop("load_id"),
        make_events_df(spark, [null_id_event] * 2),
    )


def test_duplicate_burst_is_reduced_before_reaching_state_store(spark, store, tmp_path):
    (tmp_path / "storm").mkdir()
    duplicates = make_arrow_table("bronze_checkouts_raw", [checkout("a")] * 30_000)
    pq.write_table(duplicates, tmp_path / "storm" / "upload.parquet")
    job = EventDedup(spark, store)
    query = job.start(read_event_stream(spark, str(tmp_path / "storm")))
    query.awaitTermination()
    assert job.events.read().count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_event_ids_differing_only_after_nul_byte_are_distinct(spark, store, deliver):
    job = EventDedup(spark, store)
    ids = ["a", "a\0b", "a\0c"]
    deliver(job, *(checkout("s", event_id=event_id) for event_id in ids))
    assert values(job.events.read(), "envelope.event_id") == ids


def test_batch_rewrites_only_partitions_with_changed_sessions(spark, store, deliver):
    job = FactSessions(spark, store)
    deliver(
        job,
        checkout("a"),
        checkout("stays"),
        checkout("b", SECOND),
        checkout("a", dt=SECOND),
    )
    files_before = list_data_files(job.sessions.path)
    deliver(job, checkout("a", dt=LATE), checkout("b", SECOND, dt=LATE))
    assert list_data_files(job.sessions.path) == files_before
    deliver(job, checkout("a", end="11:00", dt=LATE))
    files_after = list_data_files(job.sessions.path)
    assert {
        day for day in files_after if files_after[day] != files_before.get(day)
    } == {FIRST, LATE}


def test_replay_splits_long_history_into_bounded_batches(spark, store):
    days = [f"2024-03-{day:02}" for day in range(1, 9)]
    job = BookTables(spark, store)
    replay(
        job,
        make_events_df(
            spark, [checkout(day, day, books=[make_book("Owl")]) for day in days]
        ),
        span_days=2,
    )
    assert values(job.bridge.read().groupBy("load_id").count(), "count") == [2] * 4


def test_late_event_is_counted_under_its_partition_date(spark, store, deliver):
    job = BronzeHealth(spark, store)
    deliver(job, checkout("a"), checkout("b", LATE))
    assert values(job.report.read(), "partition_dt", "raw_events") == [
        (FIRST, 1),
        (LATE, 1),
    ]
    deliver(job, checkin("c"))
    assert values(job.report.read(), "partition_dt", "raw_events") == [
        (FIRST, 2),
        (LATE, 1),
    ]


def test_moved_session_is_removed_from_old_report_partition_after_retry(
    spark, store, deliver, branches, monkeypatch
):
    job = BranchDaily(spark, store, branches)
    columns = ("partition_dt", "total_minutes_read")
    deliver(job, checkout("s"))
    assert values(job.report.read(), *columns) == [(FIRST, 30)]
    inject_failure(monkeypatch, Table, "replace_partitions")
    with pytest.raises(StreamingQueryException):
        deliver(job, checkout("s", end="11:00", minutes_read="60", dt=LATE))
    deliver(job)
    assert values(job.sessions.read(), "partition_dt") == [LATE]
    assert values(job.report.read(), *columns) == [(LATE, 60)]


def test_visits_close_regardless_of_event_arrival_order(spark, store, deliver):
    job = VisitPairing(spark, store)
    columns = ("session_id", "status")
    deliver(job, checkin("a"), checkout("b", dt=LATE), checkout("a", end="09:00"))
    assert values(job.visits.read(), *columns) == [
        ("a", "open"),
        ("b", "checkout_only"),
    ]
    deliver(job, checkout("a", dt=LATE), checkin("b"))
    assert values(job.visits.read(), *columns) == [("a", "closed"), ("b", "closed")]


def test_later_sessions_retract_anomaly_flags(spark, store, deliver, branches):
    job = AnomalyFlags(spark, store, branches, date(2024, 3, 2))
    other_branch_events = [
        checkout(day, day, branch_id="b2") for day in (FIRST, SECOND)
    ]
    skewed_events = [
        checkout(f"s{index}", child_id=child) for index, child in enumerate("aabc")
    ]
    deliver(job, *skewed_events, *other_branch_events)
    assert values(job.flags.read(), "flag_type") == ["CHILD_CONCENTRATION", "SILENCE"]
    deliver(job, checkout("dilutes", child_id="d"), checkout("ends-silence", SECOND))
    assert job.flags.read().isEmpty()


def test_book_tables_retry_partially_written_batch_idempotently(
    spark, store, deliver, monkeypatch
):
    job = BookTables(spark, store)
    deliver(job, checkout("a", books=[make_book("Owl")]))
    inject_failure(monkeypatch, paths, "touch")
    with pytest.raises(StreamingQueryException):
        deliver(job, checkout("b", books=[make_book("owl", "Birds")]))
    deliver(job)
    assert values(job.book_usage().drop("book_key")) == [("owl", "Birds", 2, 2)]


def test_newly_scored_month_updates_eligibility_in_earlier_months(
    spark, store, deliver
):
    honorees = make_dataframe(spark, "monthly_honorees", [("c1", "2024-03-01")])
    job = LiveLeaderboard(
        spark, store, make_dataframe(spark, "children_dim", []), honorees
    )
    deliver(job, checkout("march"))
    assert values(job.leaderboard.read(), "repeat_eligible") == [True]
    deliver(job, checkout("may", LATE))
    assert values(job.leaderboard.read(), "repeat_eligible") == [False, False]
