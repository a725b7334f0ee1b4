"""Audits that report records dropped, split or double-counted in the published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr, monotonically_increasing_id

from storyhour.operators.metrics import CHILD_MONTH_KEY, PROFILE_FIELDS
from storyhour.operators.relational import first_per_group, join_lookup
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.operators.staging import (
    IS_CHECKIN,
    IS_CHECKOUT,
    IS_VALID_CHECKOUT,
    flatten_events,
    cast_checkout_columns,
    with_parsed_timestamps,
)
from storyhour.operators.star import precedence_sort_order
from storyhour.sources.scratch import materialize

_RAW_COLUMNS = ("envelope", "payload", "dt")


def checkout_quarantine(events: DataFrame) -> DataFrame:
    """Return the full raw checkouts that did not become sessions, with the first matching ``reason``."""
    parsed = with_parsed_timestamps(
        flatten_events(_find_suspect_checkouts(events), *_RAW_COLUMNS, "delivery")
    )
    valid = cast_checkout_columns(parsed.filter(IS_VALID_CHECKOUT), "delivery")
    deduped = first_per_group(
        valid, ["session_id"], [*precedence_sort_order(), asc("delivery")]
    )
    retained_ids = deduped.selectExpr(
        "session_id", "event_id AS kept_event", "delivery AS kept_delivery"
    )
    reason_sql = """
        CASE WHEN checked_in_at IS NULL OR checked_out_at IS NULL THEN 'missing_time'
             WHEN started_at IS NULL OR ended_at IS NULL THEN 'unreadable_time'
             WHEN ended_at < started_at THEN 'checkout_before_checkin'
             WHEN session_id IS NULL THEN 'null_session_id'
             WHEN event_id = kept_event THEN 'redelivered'
             ELSE 'superseded'
        END AS reason"""
    return (
        join_lookup(parsed, retained_ids, ["session_id"], nulls_match=True)
        .filter("NOT delivery <=> kept_delivery")
        .selectExpr("event_type", "envelope", "payload", reason_sql, "dt")
    )


def _find_suspect_checkouts(events: DataFrame) -> DataFrame:
    """Return the small subset of raw checkouts that are invalid or may share a session id.

    Each row is materialized with a unique ``delivery`` id, so that deduplication can retain
    exactly one of several identical copies.
    """
    checkouts = flatten_events(events.filter(IS_CHECKOUT), *_RAW_COLUMNS)
    flagged = KeyBloomFilter.of_repeats(checkouts, ["session_id"]).mark(
        checkouts, "contested"
    )
    suspects = with_parsed_timestamps(flagged).filter(
        f"contested OR ({IS_VALID_CHECKOUT}) IS NOT TRUE"
    )
    delivery_id = monotonically_increasing_id().alias("delivery")
    return materialize(
        suspects.select("event_type", *_RAW_COLUMNS, delivery_id), "doubtful-checkouts"
    )


def find_staging_mismatches(events: DataFrame) -> DataFrame:
    """Return checkouts that pass only one of the two staging filters.

    A ``kept_by`` of 'parsed' means a session without its books; 'text' means books only.
    """
    flagged = with_parsed_timestamps(
        flatten_events(events).filter(IS_CHECKOUT)
    ).selectExpr(
        "*",
        "(ended_at >= started_at) IS TRUE AS as_parsed",
        "(checked_out_at >= checked_in_at) IS TRUE AS as_text",
    )
    return flagged.filter("as_parsed != as_text").selectExpr(
        "event_id",
        "session_id",
        "checked_in_at",
        "checked_out_at",
        "partition_dt",
        "if(as_parsed, 'parsed', 'text') AS kept_by",
        "zeroifnull(array_size(books.book_genre)) AS book_entries",
    )


def find_open_sessions(events: DataFrame) -> DataFrame:
    """Return sessions with a check-in but no valid checkout, which are therefore not scored."""
    session_events = flatten_events(events).filter(f"{IS_CHECKIN} OR {IS_CHECKOUT}")
    checkin_filter = f"FILTER (WHERE {IS_CHECKIN})"
    totals = (
        with_parsed_timestamps(session_events.filter("session_id IS NOT NULL"))
        .groupBy("session_id")
        .agg(
            expr(f"max(child_id) {checkin_filter} AS child_id"),
            expr(f"max(branch_id) {checkin_filter} AS branch_id"),
            expr(f"min(started_at) {checkin_filter} AS checked_in_at"),
            expr(f"min(partition_dt) {checkin_filter} AS first_dt"),
            expr(f"count_if({IS_CHECKIN}) AS checkins"),
            expr(f"count_if({IS_CHECKOUT}) AS invalid_checkouts"),
            expr(f"count_if({IS_VALID_CHECKOUT}) AS valid_checkouts"),
        )
    )
    return totals.filter("checkins > 0 AND valid_checkouts = 0").drop("valid_checkouts")


def find_profile_conflicts(checkouts: DataFrame, children: DataFrame) -> DataFrame:
    """Return children with more than one parish or birth date, which splits their monthly score."""
    profile_columns = ["child_id", *PROFILE_FIELDS]
    profiles = checkouts.selectExpr(*profile_columns, "true AS is_checkout").union(
        children.selectExpr(*profile_columns, "false")
    )
    profile_counts = (
        profiles.filter("child_id IS NOT NULL")
        .groupBy(*profile_columns)
        .agg(
            expr("count_if(is_checkout) AS sent"),
            expr("count_if(NOT is_checkout) AS listed"),
        )
    )
    return (
        profile_counts.groupBy("child_id")
        .agg(
            expr("sort_array(collect_set(parish)) AS parishes"),
            expr("sort_array(collect_set(date_of_birth)) AS birth_dates"),
            expr("sum(sent) AS checkouts"),
            expr("sum(listed) AS registry_rows"),
        )
        .filter("size(parishes) > 1 OR size(birth_dates) > 1")
    )


def audit_score_inflation(published: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the child-months whose published and deduplicated scores differ."""
    columns = [*CHILD_MONTH_KEY, "total_books", "total_score"]
    combined = published.selectExpr(*columns, "true AS is_published").union(
        deduped.selectExpr(*columns, "false")
    )
    comparison = (
        combined.filter("child_id IS NOT NULL")
        .groupBy(*CHILD_MONTH_KEY)
        .agg(
            expr("count_if(is_published) AS published_rows"),
            expr("sum(total_books) FILTER (WHERE is_published) AS published_books"),
            expr("max(total_score) FILTER (WHERE is_published) AS published_score"),
            expr("max(total_books) FILTER (WHERE NOT is_published) AS deduped_books"),
            expr("max(total_score) FILTER (WHERE NOT is_published) AS deduped_score"),
        )
    )
    totals_match = (
        "published_books <=> deduped_books AND published_score <=> deduped_score"
    )
    mismatches = comparison.filter(
        f"published_rows > 1 OR (published_rows = 1 AND NOT ({totals_match}))"
    )
    difference = expr("round(published_score - deduped_score, 2)")
    return mismatches.withColumn("score_difference", difference)
