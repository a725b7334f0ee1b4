"""Tests for incremental loads: which partitions are rewritten or preserved, and idempotency."""

from __future__ import annotations

import json
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from storyhour.operators.star import SESSION_COLUMNS
from storyhour.plans import merges
from storyhour.plans.erasure import Records, find_inactive_children
from storyhour.plans.intake import Intake, seed
from storyhour.plans.parish_history import ParishHistory
from storyhour.plans.score_refresh import (
    IncrementalScoreStore,
    read_checkouts_for_months,
)
from storyhour.plans.warehouse import Warehouse
from storyhour.queries.season import load_relations
from storyhour.sources import json_files
from storyhour.sources.inputs import WaitingFiles
from storyhour.sources.tables import Table
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    make_book,
    checkout,
    list_data_files,
    get_final_plan,
    make_dataframe,
    inject_failure,
    make_events_df,
    make_relations,
    values,
)

JAN, FEB, MAR = (f"2024-0{month}-01" for month in (1, 2, 3))


def split_into_interleaved_loads(events_df, num_loads=3):
    """Split events by hash so that each load spans all days."""
    return [
        events_df.filter(f"pmod(xxhash64(payload, dt), {num_loads}) = {bucket}")
        for bucket in range(num_loads)
    ]


def test_correction_moves_session_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = merges.session_table(spark, str(tmp_path))
    merges.merge_sessions(
        table, make_events_df(spark, [checkout("moves", JAN), checkout("stays", FEB)])
    )
    files_before = list_data_files(tmp_path)
    events = [
        checkout("moves", JAN, "11:00", dt=MAR),
        checkout("stays", FEB, "10:10", dt=MAR),
    ]
    assert merges.merge_sessions(table, make_events_df(spark, events)) == [JAN, MAR]
    assert values(table.read(), "session_id", "partition_dt") == [
        ("moves", MAR),
        ("stays", FEB),
    ]
    files_after = list_data_files(tmp_path)
    assert files_after[FEB] == files_before[FEB]
    assert merges.merge_sessions(table, make_events_df(spark, events)) == []
    assert list_data_files(tmp_path) == files_after


def test_merge_can_be_retried_after_failure_between_partition_writes(
    spark, tmp_path, monkeypatch
):
    table = merges.session_table(spark, str(tmp_path))
    merges.merge_sessions(
        table, make_events_df(spark, [checkout(None, JAN), checkout("stays", JAN)])
    )
    batch_df = make_events_df(
        spark, [checkout(None, JAN, "11:00", dt=FEB), checkout("new", FEB)]
    )
    inject_failure(monkeypatch, Table, "edit_partitions", after_calls=1)
    with pytest.raises(InjectedFailure):
        merges.merge_sessions(table, batch_df)
    merges.merge_sessions(table, batch_df)
    stored_rows = values(table.read(), "session_id", "partition_dt")
    assert stored_rows == [(None, FEB), ("new", FEB), ("stays", JAN)]


def test_upsert_source_does_not_depend_on_target_files(spark, tmp_path, monkeypatch):
    table = merges.session_table(spark, str(tmp_path))
    input_files = []
    merges.merge_sessions(table, make_events_df(spark, [checkout("moves", JAN)]))

    def record_input_files(_table, updates_df, _days):
        spark.catalog.clearCache()
        input_files.append(updates_df.select("*").inputFiles())

    monkeypatch.setattr(merges, "upsert_sessions", record_input_files)
    merges.merge_sessions(
        table, make_events_df(spark, [checkout("moves", JAN, "11:00", dt=FEB)])
    )
    assert input_files and table.path not in str(input_files)


def test_incremental_sessions_match_full_build(spark, tmp_path, awkward_dir):
    relations = load_relations(spark, awkward_dir)
    table = merges.session_table(spark, str(tmp_path))
    for batch_df in split_into_interleaved_loads(relations.events):
        merges.merge_sessions(table, batch_df)
    assert_same_rows(table.read().select(*SESSION_COLUMNS), relations.fact_sessions)


def test_null_does_not_overwrite_genre_and_retry_reports_same_changes(spark, tmp_path):
    table = merges.book_table(spark, str(tmp_path))
    first_df = make_events_df(
        spark, [checkout("a", books=[make_book("Owl", "Nature"), make_book("Fox")])]
    )
    second_df = make_events_df(
        spark,
        [
            checkout(
                "b",
                books=[make_book("Owl"), make_book("Fox", "Fables"), make_book("Sun")],
            )
        ],
    )
    for load_id, batch_df in (
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
    ):
        merges.merge_books(table, batch_df, load_id)
    assert values(
        merges.get_book_changes(table), "book_title", "book_genre", "outcome"
    ) == [
        ("Fox", "Fables", "updated"),
        ("Owl", "Nature", "kept"),
        ("Sun", None, "inserted"),
    ]


def test_reloaded_partition_contains_only_latest_load(spark, tmp_path):
    table = merges.bridge_table(spark, str(tmp_path))
    old_events = [
        checkout("old", day, books=[make_book("Owl")]) for day in (JAN, FEB, MAR)
    ]
    merges.reload_session_books(
        table, make_events_df(spark, old_events), date(2024, 1, 1)
    )
    new_events = [checkout("new", day, books=[make_book("Fox")]) for day in (JAN, MAR)]
    merges.reload_session_books(
        table, make_events_df(spark, new_events), date(2024, 2, 1), date(2024, 3, 1)
    )
    assert values(table.read(), "partition_dt", "session_id") == [
        (JAN, "old"),
        (MAR, "new"),
    ]


def test_new_genre_recomputes_earlier_month_after_failed_refresh(
    spark, tmp_path, monkeypatch
):
    store = IncrementalScoreStore(
        spark, str(tmp_path), make_dataframe(spark, "children_dim", [])
    )
    first_events = [
        checkout("jan", JAN, books=[make_book("Owl")]),
        checkout("feb", FEB),
    ]
    store.take_in(make_events_df(spark, first_events), "first")
    # February's checkout is also redelivered, which changes nothing because it has no books.
    event_with_genre = checkout(
        "mar", MAR, child_id="c2", books=[make_book("owl", "Birds")]
    )
    second_df = make_events_df(spark, [first_events[1], event_with_genre])
    inject_failure(monkeypatch, Table, "edit_partitions")
    with pytest.raises(InjectedFailure):
        store.take_in(second_df, "second")
    assert store.take_in(second_df, "second") == [f"{JAN} 00:00:00", f"{MAR} 00:00:00"]
    assert store.take_in(second_df, "second") == []
    assert values(store.scores.read(), "score_month", "total_books", "genre_count") == [
        (datetime(2024, 1, 1), 1, 1),
        (datetime(2024, 2, 1), 0, 0),
        (datetime(2024, 3, 1), 1, 1),
    ]


def test_incremental_scores_match_full_build(spark, tmp_path, awkward_dir):
    relations = load_relations(spark, awkward_dir)
    store = IncrementalScoreStore(spark, str(tmp_path), relations.children)
    for load_id, batch_df in enumerate(split_into_interleaved_loads(relations.events)):
        store.take_in(batch_df, load_id)
    assert_same_rows(store.scores.read(), relations.monthly_scores)


def test_file_ingestion_is_idempotent(spark, tmp_path, awkward_dir):
    ingestion = Intake(spark, str(tmp_path))
    pending_files = WaitingFiles.from_tables(spark, awkward_dir)
    seed(ingestion.children, load_relations(spark, awkward_dir).children)
    tables = [ingestion.events, ingestion.children, ingestion.honorees]
    tables += [
        ingestion.rejected_lines,
        ingestion.rejected_children,
        ingestion.rejected_honorees,
    ]
    ingestion.take_in(pending_files)
    snapshots = [table.read().toArrow() for table in tables]
    ingestion.take_in(pending_files)
    for table, snapshot in zip(tables, snapshots):
        assert snapshot.num_rows > 0
        assert_same_rows(table.read(), snapshot)
    stored_line_count = (
        ingestion.events.read().count() + ingestion.rejected_lines.read().count()
    )
    assert stored_line_count == pending_files.event_lines.count()


def test_corrected_file_is_removed_from_quarantine(spark, tmp_path):
    ingestion = Intake(spark, str(tmp_path))
    line = json.dumps(checkout("s"))

    def upload(*files):
        ingestion.add_events(
            json_files.event_lines(make_dataframe(spark, "event_files", files))
        )

    # The first upload of a.json is intentionally truncated.
    upload(("a.json", MAR, line[:20]), ("b.json", MAR, line))
    assert values(ingestion.rejected_lines.read(), "file_path", "line") == [
        ("a.json", line[:20])
    ]
    upload(("a.json", MAR, line))
    assert values(ingestion.events.read(), "file_path") == ["a.json", "b.json"]
    assert ingestion.rejected_lines.read().isEmpty()


def test_refresh_prunes_checkout_partitions_to_affected_months(spark, tmp_path):
    store = IncrementalScoreStore(
        spark, str(tmp_path), make_dataframe(spark, "children_dim", [])
    )
    store.take_in(
        make_events_df(spark, [checkout(day, day) for day in (JAN, FEB, MAR)]), "first"
    )
    affected_df = store.scores.read([f"{FEB} 00:00:00"])
    plan = get_final_plan(
        read_checkouts_for_months(store.checkouts.read(), affected_df)
    )
    assert re.search(
        r"checked_in_at.*PartitionFilters: \[[^\]]*score_month[^\]]*2024-02-01", plan
    )


def test_replay_recovers_malformed_lines_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    event = checkout("s", books=[make_book("Owl"), None])
    payload = event["payload"]
    # Synthetic malformed payloads, each with its expected book count (None if unrecoverable).
    cases = [
        (json.dumps(payload), 2),
        ({**payload, "books": json.dumps(payload["books"])}, 0),
        (json.dumps({**payload, "books": {"book_title": "Owl"}}), 0),
        ({**payload, "books": ["Owl"]}, None),
        (json.dumps(payload) + "{}", None),
        (json.dumps(json.dumps(payload)), None),
        ("null", None),
    ]
    lines = [json.dumps({**event, "payload": malformed}) for malformed, _ in cases]
    body = "\n".join(
        [
            json.dumps(event),
            "",
            *lines,
            lines[0][:-1],
            '{"envelope": 1, "payload": "{}"}',
        ]
    )
    ingestion = Intake(spark, str(tmp_path))
    ingestion.add_events(
        json_files.event_lines(
            make_dataframe(spark, "event_files", [("a.json", MAR, body)])
        )
    )
    inject_failure(monkeypatch, Table, "edit_partitions", after_calls=1)
    with pytest.raises(InjectedFailure):
        ingestion.replay_quarantine()
    ingestion.replay_quarantine()
    assert values(
        ingestion.replay_outcomes(), "line_number", "outcome", "book_entries"
    ) == [
        (line_number, "kept" if book_count is None else "recovered", book_count)
        for line_number, book_count in enumerate(
            [*(count for _, count in cases), None, None], 3
        )
    ]
    assert_same_rows(
        ingestion.raw_events(),
        make_events_df(spark, [event, event, checkout("s"), checkout("s")]),
    )


def test_late_and_corrected_sessions_split_and_remove_validity_periods(spark, tmp_path):
    history = ParishHistory(spark, str(tmp_path))
    first_events = [
        checkout("jan", JAN),
        checkout("mar", MAR),
        checkout("feb", FEB, child_id="wrong"),
    ]
    history.take_in(make_events_df(spark, first_events), "first")
    history.take_in(
        make_events_df(spark, [checkout("feb", FEB, end="11:00", parish="South")]),
        "second",
    )
    assert values(
        history.periods.read(), "child_id", "version", "parish", "valid_to"
    ) == [
        ("c1", 1, "North", datetime(2024, 2, 1, 10)),
        ("c1", 2, "South", datetime(2024, 3, 1, 10)),
        ("c1", 3, "North", None),
    ]


def test_erasure_removes_child_from_all_files_after_retry(spark, tmp_path, monkeypatch):
    events = [
        checkout("gone-session", JAN, child_id="gone", books=[make_book("gone book")]),
        checkout("gone-session", JAN, child_id=None, dt=FEB),
        checkout("stays", FEB),
    ]
    records = Records(spark, str(tmp_path), Warehouse.in_folder(spark, str(tmp_path)))
    records.store(
        make_relations(spark, events, [("gone", "North", None)], [("gone", JAN)])
    )
    inactive_df = find_inactive_children(
        make_events_df(spark, events), date(2024, 2, 1)
    )
    inject_failure(monkeypatch, Table, "_apply_edit")
    with pytest.raises(InjectedFailure):
        records.erase(inactive_df)
    records.erase(inactive_df)
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in tmp_path.rglob("*.parquet")
        ]
    )
    assert "stays" in file_contents and "gone" not in file_contents
