"""Data quality checks. All but the suite and the freshness check return their violations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators import quality, staging
from storyhour.operators.leaderboard import CONTEST_KEY, get_top_ranks
from storyhour.operators.metrics import SCORE_KEY
from storyhour.operators.relational import prepend_constant_columns, union_all
from storyhour.plans import validation
from storyhour.queries.season import AS_OF, load_relations
from storyhour.sources.scratch import materialize

EVENT_TYPES = ("checkin", "checkout")
REQUIRED_SESSION_COLUMNS = (
    "session_id",
    "child_id",
    "minutes_read",
    "checked_in_at",
    "checked_out_at",
)
# The valid score range, and a narrower range used to flag outliers for review.
SCORE_RANGES = ((0, 100), (10, 90))
# Check times around the end of the season, spanning the last partition going from fresh to stale.
FRESHNESS_TIMES = (
    datetime(2024, 5, 31, 12),
    datetime(2024, 6, 1, 0),
    datetime(2024, 6, 1, 12),
    datetime(2024, 6, 2, 12),
)


def quality_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the six validated relations and count failures for all 34 checks."""
    relations = load_relations(spark, data_dir, as_of)
    # Prune the notes: no check reads them, and they account for most of the bridge table's size.
    session_books = relations.fact_session_books.select("session_id", "book_key")
    sessions = relations.sessions(
        *REQUIRED_SESSION_COLUMNS, "branch_id", "partition_dt", in_place=True
    )
    relations = relations.using(
        fact_sessions=sessions, fact_session_books=session_books
    )
    for stage in validation.STAGES:
        relations = relations.computing_once(*stage)
    return validation.quality_suite(relations)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = FRESHNESS_TIMES
) -> DataFrame:
    """Check raw event freshness at each ``as_of`` time: warn after one day, error after two."""
    return quality.check_source_freshness(
        load_relations(spark, data_dir).events, "dt", as_of
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null in a required session column."""
    sessions = load_relations(spark, data_dir).sessions(
        *REQUIRED_SESSION_COLUMNS, "partition_dt"
    )
    checks = [
        (quality.not_null(name), {"column_name": name})
        for name in REQUIRED_SESSION_COLUMNS
    ]
    violations = quality.find_failing_rows(sessions, checks)
    return violations.select("column_name", "session_id", "partition_dt")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate session IDs and event IDs in the staged checkouts."""
    checkouts = load_relations(spark, data_dir).stage_checkouts
    ids = checkouts.unpivot(
        [], ["session_id", "event_id"], "column_name", "repeated_value"
    )
    return quality.check_unique_combination(ids.dropna(), ids.columns)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (session, book) pairs in the bridge table."""
    session_books = load_relations(spark, data_dir).fact_session_books
    return quality.check_unique_combination(session_books, ["session_id", "book_key"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw event types other than check-in and checkout."""
    events = load_relations(spark, data_dir).events
    return quality.check_accepted_values(events, "event_type", EVENT_TYPES)


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly scores outside the valid range or the narrower review range."""
    checks = [
        (
            quality.between("total_score", low, high),
            {"lower_bound": low, "upper_bound": high},
        )
        for low, high in SCORE_RANGES
    ]
    violations = quality.find_failing_rows(
        load_relations(spark, data_dir).monthly_scores, checks
    )
    return violations.select("lower_bound", "upper_bound", *SCORE_KEY, "total_score")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with negative reading minutes."""
    return quality.check_non_negative(
        load_relations(spark, data_dir).fact_sessions, "minutes_read"
    )


def check_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw checkouts whose checkout time precedes their check-in time."""
    raw_checkouts = staging.flatten_events(
        load_relations(spark, data_dir).events
    ).filter(staging.IS_CHECKOUT)
    checkouts = staging.cast_checkout_columns(
        staging.with_parsed_timestamps(raw_checkouts)
    )
    return quality.check_ordered(checkouts, "checked_in_at", "checked_out_at").select(
        "event_id", "session_id", "checked_in_at", "checked_out_at", "partition_dt"
    )


def check_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw book entries with an empty or whitespace-only title."""
    entries = staging.book_entries(load_relations(spark, data_dir).events)
    return quality.check_not_blank(entries, "book_title")


def check_single_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups with multiple winners, per contest (where this is invalid) and per parish."""
    relations = load_relations(spark, data_dir)
    winners = materialize(
        get_top_ranks(relations.monthly_scores, relations.honorees, 1), "winners"
    )
    groupings = {
        "parish_bracket_month": CONTEST_KEY,
        "parish_month": ("parish", "score_month"),
    }
    return union_all(
        prepend_constant_columns(
            quality.check_single_winner(winners, group_keys, "parish_rank"),
            grouped_by=name,
        )
        for name, group_keys in groupings.items()
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching registered child, branch or valid session."""
    relations = load_relations(spark, data_dir)
    sessions = materialize(
        relations.sessions("session_id", "child_id", "branch_id"), "sessions"
    )
    foreign_keys = [
        ("fact_sessions", sessions, "child_id", relations.children),
        ("fact_sessions", sessions, "branch_id", relations.dim_branches),
        ("fact_session_books", relations.fact_session_books, "session_id", sessions),
        ("monthly_honorees", relations.honorees, "child_id", relations.children),
    ]
    return union_all(
        prepend_constant_columns(
            quality.check_references(df, column, referenced_df).toDF(
                "missing_value", "n_records"
            ),
            relation=name,
            column_name=column,
        )
        for name, df, column, referenced_df in foreign_keys
    )
