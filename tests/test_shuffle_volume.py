"""Test that jobs stay within shuffle budgets, even when no table is small enough to broadcast."""

from __future__ import annotations

import json

import pytest

from storyhour.cli import discover_queries
from storyhour.plans import merges
from storyhour.plans.intake import Intake
from storyhour.plans.score_refresh import IncrementalScoreStore
from storyhour.session import session_settings
from storyhour.sources.json_files import event_lines
from storyhour.streaming.replay import replay
from storyhour.streaming.sessions import BranchDaily, FactSessions
from tests import volume
from tests.support import (
    checkout,
    make_dataframe,
    make_events_df,
    make_relations,
    values,
)
from tests.volume import (
    DAYS,
    FIELD_BYTES,
    SESSION_COUNT,
    make_deterministic_uuid,
    measure_shuffle_amplification,
)

# (query name, field to enlarge, shuffle budget as a multiple of that field's total bytes)
SHUFFLE_BUDGETS = [
    ("child_erasure", "client_id", 0.5),
    ("catalog_publish", "client_id", 0.5),
    ("stream_leaderboard", "session_id", 7),
    ("stream_anomaly_flags", "child_id", 6),
    ("daily_build_restart", "client_id", 0.5),
    ("gated_build", "client_id", 0.5),
    ("stream_event_dedup", "notes", 0.5),
    ("stream_fact_sessions", "client_id", 2.5),
    ("stream_branch_daily", "client_id", 2.5),
    ("daily_build", "notes", 0.5),
    ("sessions_incremental_merge", "client_id", 2),
    ("monthly_scores_refresh", "session_id", 7),
    ("files_to_leaderboard", "client_id", 0.5),
    ("checkout_quarantine", "notes", 0.5),
    ("child_parish_history", "client_id", 1),
    ("quality_suite", "event_id", 0.5),
]


@pytest.mark.parametrize(("name", "field", "budget"), SHUFFLE_BUDGETS)
def test_shuffle_amplification_is_within_budget(spark, tmp_path, name, field, budget):
    assert (
        measure_shuffle_amplification(spark, tmp_path, discover_queries()[name], field)
        < budget
    )


def test_stream_skips_staging_for_new_date_partition(spark, tmp_path):
    moved_session_events = [
        checkout("moves", DAYS[0]),
        checkout("moves", DAYS[0], "11:00", dt=DAYS[1]),
    ]
    events_df = make_events_df(
        spark,
        [
            *moved_session_events,
            *(checkout(f"s{i}", DAYS[1]) for i in range(SESSION_COUNT)),
        ],
    )
    job = FactSessions(spark, str(tmp_path / "store"))
    written_rows = volume.measure_written_rows(
        spark, tmp_path / "log", lambda: replay(job, events_df)
    )
    # Each session is written three times: as a landed event, in its micro-batch and to the table.
    assert written_rows < 3.5 * SESSION_COUNT
    assert (
        job.sessions.read().count()
        == job.sessions.read([DAYS[1]]).count()
        == SESSION_COUNT + 1
    )


def test_branch_report_refresh_shuffles_fewer_bytes_than_raw_reader_ids(
    spark, tmp_path
):
    reader_ids = [make_deterministic_uuid(i) for i in range(10_000)]
    branches_df = make_dataframe(
        spark, "dim_branches", [("b1", "Hill", "North", "East")]
    )
    job = BranchDaily(spark, str(tmp_path / "store"), branches_df)
    events = [checkout(child, DAYS[0], child_id=child) for child in reader_ids]
    merges.merge_sessions(job.sessions, make_events_df(spark, events))
    shuffled_bytes = volume.measure_shuffled_bytes(
        spark, tmp_path / "log", lambda: job.days_changed([DAYS[0]], 0)
    )
    assert shuffled_bytes < sum(map(len, reader_ids))
    assert values(job.report.read(), "branch_name", "unique_readers") == [
        ("Hill", len(reader_ids))
    ]


def test_scoring_shuffles_each_registry_row_at_most_twice(spark, tmp_path):
    children = [(f"c{i}", "South", "2015-06-01") for i in range(SESSION_COUNT)]
    scores_df = make_relations(
        spark, [checkout("s", parish=None)], children
    ).monthly_scores
    assert volume.measure_shuffled_rows(
        spark, tmp_path / "log", scores_df.collect
    ) < 2.5 * len(children)
    assert values(scores_df, "child_id", "parish") == [("c1", "South")]


def test_merge_with_single_update_does_not_join_entire_batch(spark, tmp_path):
    table = merges.session_table(spark, str(tmp_path / "table"))
    merges.merge_sessions(table, make_events_df(spark, [checkout("s0", "2023-12-01")]))
    batch_df = make_events_df(spark, volume.make_events_with_long_field("client_id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_bytes = volume.measure_shuffled_bytes(
            spark, tmp_path / "log", lambda: merges.merge_sessions(table, batch_df)
        )
    assert shuffled_bytes < 1.5 * SESSION_COUNT * FIELD_BYTES
    assert table.read().count() == table.read(DAYS).count() == SESSION_COUNT + 1


def test_incremental_refresh_does_not_shuffle_unaffected_scores(spark, tmp_path):
    store = IncrementalScoreStore(
        spark, str(tmp_path / "store"), make_dataframe(spark, "children_dim", [])
    )
    store.take_in(
        make_events_df(
            spark, [checkout(f"s{i}", child_id=f"c{i}") for i in range(SESSION_COUNT)]
        ),
        1,
    )
    late_events_df = make_events_df(spark, [checkout("late")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = volume.measure_shuffled_rows(
            spark, tmp_path / "log", lambda: store.take_in(late_events_df, 2)
        )
    assert shuffled_rows < SESSION_COUNT / 2
    assert values(store.scores.read(), "total_sessions") == [1] * (
        SESSION_COUNT - 1
    ) + [2]


def test_event_files_grouped_by_day_are_ingested_without_shuffle(spark, tmp_path):
    events = sorted(
        volume.make_events_with_long_field("notes"), key=lambda event: event["dt"]
    )
    files = [
        (f"{i}.json", event["dt"], json.dumps(event)) for i, event in enumerate(events)
    ]
    ingestion = Intake(spark, str(tmp_path / "store"))
    lines_df = event_lines(make_dataframe(spark, "event_files", files))
    shuffled_bytes = volume.measure_shuffled_bytes(
        spark, tmp_path / "log", lambda: ingestion.add_events(lines_df)
    )
    assert shuffled_bytes < 0.5 * SESSION_COUNT * FIELD_BYTES
    assert ingestion.raw_events().count() == len(events)
