"""The star schema: sessions, books and the bridge table between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, expr

from storyhour.functions.text import book_key, is_blank
from storyhour.operators.relational import (
    first_per_group,
    join_lookup,
    union_all,
    with_columns_evaluated_once,
)
from storyhour.operators.sieve import KeyBloomFilter

SESSION_COLUMNS = (
    "session_id",
    "child_id",
    "branch_id",
    "librarian_id",
    "checked_in_at",
    "checked_out_at",
    "minutes_read",
    "is_auto_checkout",
    "client_id",
    "source_system",
    "schema_version",
    "partition_dt",
)

# Sort columns for deduplicating session versions, nulls last. All sort descending except the
# arrival date, so a redelivery never moves a session to another partition.
VERSION_PRECEDENCE = (
    "checked_out_at",
    "event_id",
    "partition_dt",
    "child_id",
    "branch_id",
    "librarian_id",
    "checked_in_at",
    "minutes_read",
    "is_auto_checkout",
    "client_id",
    "parish",
    "date_of_birth",
    "source_system",
    "schema_version",
)
# The equivalent sort columns for bridge rows with the same session and book.
BRIDGE_PRECEDENCE = (
    "checked_out_at",
    "partition_dt",
    "notes",
    "child_id",
    "branch_id",
    "is_auto_checkout",
)


def precedence_sort_order(
    precedence: Sequence[str] = VERSION_PRECEDENCE,
) -> list[Column]:
    """Return the sort order that puts the highest-precedence version first."""
    return [asc(name) if name == "partition_dt" else desc(name) for name in precedence]


def version_precedence_key() -> Column:
    """Build a struct that is greater for higher precedence, for use where a sort order cannot be.

    It holds the version's precedence columns, with the arrival date as a negated epoch day.
    """
    negated_date = "-unix_date(date(partition_dt)) AS earliness"
    fields = [
        negated_date if name == "partition_dt" else name for name in VERSION_PRECEDENCE
    ]
    return expr(f"struct({', '.join(fields)})")


def unpack_precedence_key(df: DataFrame, key_col: str) -> DataFrame:
    """Expand a ``version_precedence_key`` column back into the original columns."""
    date_expr = f"string(date_from_unix_date(-{key_col}.earliness)) AS partition_dt"
    return df.selectExpr(
        f"* EXCEPT ({key_col})", f"{key_col}.* EXCEPT (earliness)", date_expr
    )


def fact_sessions(
    checkouts: DataFrame,
    columns: Sequence[str] = SESSION_COLUMNS,
    in_place: bool = False,
) -> DataFrame:
    """Keep each session's highest-precedence version across all days. Null ids form one session.

    Request only the ``columns`` you need. Tie-breakers after the last of them cannot change the
    result, so they are neither read nor shuffled.

    ``in_place`` scans the checkouts three times, to shuffle only the sessions that may have several
    versions. If the checkouts are clustered by day, so is the result.
    """
    precedence = list(VERSION_PRECEDENCE)
    while len(precedence) > 1 and precedence[-1] not in columns:
        precedence.pop()
    order_by = precedence_sort_order(precedence)
    if not in_place:
        return first_per_group(checkouts, ["session_id"], order_by).selectExpr(*columns)
    duplicate_filter = KeyBloomFilter.of_repeats(checkouts, ["session_id"])
    deduplicated = first_per_group(
        duplicate_filter.caught(checkouts), ["session_id"], order_by
    )
    rebalanced = deduplicated.hint("rebalance", "partition_dt")
    return duplicate_filter.passed(checkouts).union(rebalanced).selectExpr(*columns)


def dim_books(checkout_events: DataFrame) -> DataFrame:
    """Return one row per book, with the maximum title and the maximum genre logged for it."""
    # Zipping two fields prunes the long notes from the scan, and taking distinct spellings
    # first means that a popular title is hashed only once.
    spellings = checkout_events.selectExpr(
        "inline(arrays_zip(books.book_title, books.book_genre)) AS (book_title, book_genre)"
    ).distinct()
    return deduplicate_books(_with_book_key(spellings))


def _with_book_key(entries: DataFrame) -> DataFrame:
    """Drop entries with a blank title and add ``book_key``."""
    valid_entries = entries.filter(~is_blank("book_title"))
    return with_columns_evaluated_once(valid_entries, book_key=book_key("book_title"))


def deduplicate_books(books: DataFrame) -> DataFrame:
    """Aggregate to one row per book. The operation is order-independent and idempotent."""
    return books.groupBy("book_key").agg(
        expr("max(book_title) AS book_title"), expr("max(book_genre) AS book_genre")
    )


def fact_session_books(checkout_events: DataFrame) -> DataFrame:
    """Return one row per titled book in each checkout event, without deduplicating."""
    # Look up notes by array index, so they are pruned from the scan when unused.
    entries = checkout_events.selectExpr(
        "*", "posexplode(books.book_title) AS (place, book_title)"
    )
    return _with_book_key(entries).selectExpr(
        "session_id",
        "child_id",
        "branch_id",
        "book_key",
        "books[place].notes AS notes",
        "checked_out_at",
        "is_auto_checkout",
        "partition_dt",
    )


def deduplicate_session_books(session_books: DataFrame) -> DataFrame:
    """Keep one row per non-null session id and book, across redeliveries and corrections."""
    return first_per_group(
        session_books.filter("session_id IS NOT NULL"),
        ["session_id", "book_key"],
        precedence_sort_order(BRIDGE_PRECEDENCE),
    )


def sessions_with_books(
    sessions: DataFrame, session_books: DataFrame, books: DataFrame
) -> DataFrame:
    """Left-join sessions to their books: one row per bridge row, or null book columns if none."""
    facts = sessions.select(
        "session_id",
        "child_id",
        "branch_id",
        "checked_in_at",
        "minutes_read",
        "partition_dt",
    )
    bridge = session_books.select("session_id", "book_key")
    # A single outer join would be shorter, but Spark cannot split the side that may be skewed.
    matched = join_lookup(
        join_lookup(bridge, books, ["book_key"]), facts, ["session_id"], "inner"
    )
    unmatched = join_lookup(
        facts, bridge.select("session_id").distinct(), ["session_id"], "left_anti"
    )
    return union_all([unmatched, matched])
