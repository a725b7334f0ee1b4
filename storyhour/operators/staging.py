"""Staging: flatten nested raw events into checkouts.

A checkout is a child leaving a reading session, not a loan. Sessions and books are staged
separately with different filters; ``audits.find_staging_mismatches`` lists where they differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from storyhour.functions.parsing import read_flag, read_integer, read_time
from storyhour.operators.relational import with_columns_evaluated_once

# Predicates on flattened events. The last one requires ``with_parsed_timestamps``.
IS_CHECKIN = "event_type = 'checkin'"
IS_CHECKOUT = "event_type = 'checkout'"
IS_VALID_CHECKOUT = f"{IS_CHECKOUT} AND ended_at >= started_at"

_ID_COLUMNS = ("event_id", "session_id", "child_id", "branch_id", "librarian_id")


def flatten_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten raw event fields into unparsed top-level columns, passing ``extra_cols`` through."""
    return events.selectExpr(
        "event_type", "envelope.*", "payload.*", "dt AS partition_dt", *extra_cols
    )


def book_entries(events: DataFrame) -> DataFrame:
    """Explode each raw event's book list into one row per entry, numbered from 1."""
    entries = flatten_events(events).selectExpr(
        "*", "posexplode(books.book_title) AS (place, title)"
    )
    return entries.selectExpr(
        "event_id",
        "session_id",
        "partition_dt",
        "place + 1 AS entry_number",
        "title AS book_title",
    )


def with_parsed_timestamps(flat_events: DataFrame) -> DataFrame:
    """Add the parsed timestamps ``started_at`` and ``ended_at`` to flattened events."""
    return with_columns_evaluated_once(
        flat_events,
        started_at=read_time("checked_in_at"),
        ended_at=read_time("checked_out_at"),
    )


def stage_checkouts(events: DataFrame) -> DataFrame:
    """Return typed checkouts whose check-in and checkout timestamps parse and are in order.

    Duplicate deliveries and null ids are kept. Unparseable minutes and flags become null.
    """
    return cast_checkout_columns(
        with_parsed_timestamps(flatten_events(events)).filter(IS_VALID_CHECKOUT)
    )


def cast_checkout_columns(parsed_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast events with parsed timestamps to the ``stage_checkouts`` schema, plus ``extra_cols``."""
    typed = parsed_events.withColumns(
        {
            "minutes_read": read_integer("minutes_read"),
            "auto_checkout": read_flag("auto_checkout"),
        }
    )
    return typed.selectExpr(
        *_ID_COLUMNS,
        "started_at AS checked_in_at",
        "ended_at AS checked_out_at",
        "minutes_read",
        "auto_checkout AS is_auto_checkout",
        "client_id",
        "parish",
        "date_of_birth",
        "source_system",
        "schema_version",
        "partition_dt",
        *extra_cols,
    )


def stage_checkout_events(events: DataFrame) -> DataFrame:
    """Return checkouts whose timestamps are in order as strings, with their book lists.

    Timestamps are left unparsed. A missing or unparseable auto-checkout flag defaults to false.
    """
    checkouts = flatten_events(events).filter(
        f"{IS_CHECKOUT} AND checked_out_at >= checked_in_at"
    )
    typed = checkouts.withColumns(
        {
            "minutes_read": read_integer("minutes_read"),
            "is_auto_checkout": coalesce(read_flag("auto_checkout"), lit(False)),
        }
    )
    return typed.selectExpr(
        *_ID_COLUMNS,
        "checked_in_at",
        "checked_out_at",
        "minutes_read",
        "is_auto_checkout",
        "client_id",
        "source_system",
        "schema_version",
        "books",
        "partition_dt",
    )
