"""Tests for staging and the star schema, with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from storyhour.operators import star
from storyhour.queries.season import load_relations
from tests.support import (
    assert_same_rows,
    make_book,
    checkin,
    checkout,
    make_relations,
    values,
)


def test_staging_keeps_only_checkouts_with_ordered_timestamps(spark):
    events = [
        checkin("arrived"),
        checkout("no-start", checked_in_at=None),
        checkout("no-end", checked_out_at=None),
        checkout("reversed", end="09:59"),
        checkout("shouted", event_type="CHECKOUT"),
        checkout("instant", end="10:00"),
    ]
    relations = make_relations(spark, events)
    assert values(relations.stage_checkouts, "session_id") == ["instant"]
    assert values(relations.stage_checkout_events, "session_id") == ["instant"]


def test_mixed_timestamp_formats_keep_session_but_drop_bridge_rows(spark):
    event = checkout(
        "s", checked_out_at="2024-03-01T10:00:00.500Z", books=[make_book("Owl")]
    )
    relations = make_relations(spark, [event])
    assert values(relations.fact_sessions, "session_id") == ["s"]
    assert relations.fact_session_books.isEmpty()
    assert values(relations.silver_health_daily, "bronze_checkout_before_checkin") == [
        1
    ]


def test_missing_auto_checkout_is_null_in_sessions_and_false_in_bridge(spark):
    relations = make_relations(
        spark, [checkout("s", auto_checkout=None, books=[make_book("Owl")])]
    )
    assert values(relations.fact_sessions, "is_auto_checkout") == [None]
    assert values(relations.fact_session_books, "is_auto_checkout") == [False]


def test_dedup_prefers_latest_checkout_then_max_event_id_then_earliest_arrival(spark):
    events = [
        checkout("s", end="10:30", event_id="e9", minutes_read="1"),
        checkout("s", end="10:45", event_id="e2", minutes_read="2"),
        checkout("s", end="10:45", event_id=None, minutes_read="3"),
        checkout("s", end="10:45", event_id="e3", minutes_read="-4", dt="2024-03-02"),
        checkout("s", end="10:45", event_id="e3", minutes_read="5", dt="2024-03-09"),
        checkout("s", end="11:00", checked_in_at="Invalid Date"),
    ]
    sessions = make_relations(spark, events).fact_sessions
    assert values(sessions, "checked_out_at", "minutes_read", "partition_dt") == [
        (datetime(2024, 3, 1, 10, 45), -4, "2024-03-02")
    ]


def test_null_session_ids_form_one_session(spark):
    events = [checkout(None, child_id=child) for child in ("c1", "c2", "c3")]
    assert values(make_relations(spark, events).fact_sessions, "child_id") == ["c3"]


def test_sessions_are_unaffected_by_redelivery_and_row_order(spark, awkward_dir):
    relations = load_relations(spark, awkward_dir)
    late_events = relations.events.withColumn("dt", lit("2024-12-31"))
    replayed = relations.using(
        events=late_events.union(relations.events).repartition(5)
    )
    assert_same_rows(replayed.fact_sessions, relations.fact_sessions)
    assert_same_rows(
        star.deduplicate_session_books(replayed.fact_session_books),
        star.deduplicate_session_books(relations.fact_session_books),
    )


@pytest.mark.parametrize(
    "column", ["partition_dt", "branch_id", "minutes_read", "client_id"]
)
def test_column_pruning_does_not_change_dedup_result(spark, awkward_dir, column):
    relations = load_relations(spark, awkward_dir)
    columns = ("session_id", column)
    assert_same_rows(
        relations.sessions(*columns), relations.fact_sessions.select(*columns)
    )


def test_dim_books_takes_max_title_and_genre_independently(spark):
    books = [
        make_book(" matilda ", "Humour"),
        make_book("Matilda", "Fiction"),
        make_book(" \t"),
        make_book(None),
        None,
    ]
    assert values(make_relations(spark, [checkout("s", books=books)]).dim_books) == [
        ("91F2B7DFD8FC3D900133C356F92C4E20", "Matilda", "Humour")
    ]


def test_bridge_preserves_duplicates_and_untruncated_notes(spark):
    notes = "word " * 5000
    event = checkout(
        "s",
        books=[
            None,
            make_book("Owl", notes=notes),
            make_book(""),
            make_book("Fox", notes=""),
        ],
    )
    bridge = make_relations(
        spark, [event, event, checkout("none", books=[])]
    ).fact_session_books
    assert values(bridge, "notes") == ["", "", notes, notes]
    assert values(star.deduplicate_session_books(bridge), "notes") == ["", notes]
