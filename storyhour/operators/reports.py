"""Daily reports on branch activity and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from storyhour.functions.packing import pack_id
from storyhour.functions.rounding import rounded_quotient
from storyhour.operators.relational import join_lookup
from storyhour.operators.staging import IS_CHECKIN, IS_CHECKOUT, flatten_events

# The session columns that the branch report is computed from.
BRANCH_REPORT_FIELDS = (
    "partition_dt",
    "branch_id",
    "child_id",
    "minutes_read",
    "is_auto_checkout",
)
_BRANCH_LABEL_COLUMNS = ("branch_name", "parish", "county")
# The fields that get a null count in the bronze health report.
MONITORED_FIELDS = (
    "event_id",
    "session_id",
    "branch_id",
    "checked_in_at",
    "checked_out_at",
    "minutes_read",
)


def branch_daily(sessions: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate sessions, minutes, readers and auto-checkouts per day and branch, busiest first.

    A branch is identified by its label (name, parish and county), so unlisted branches share one
    row with a null label. A branch that is listed twice has its sessions counted twice.
    """
    packed_ids = {name: pack_id(name) for name in ("branch_id", "child_id")}
    packed_sessions = sessions.select(*BRANCH_REPORT_FIELDS).withColumns(packed_ids)
    listings = _count_branch_listings(
        branches.withColumn("branch_id", packed_ids["branch_id"])
    )
    # Sessions are grouped by label only if several branches share it. Otherwise they are
    # aggregated once per branch, and the totals are joined to each of its labels.
    grouping_keys = listings.selectExpr(
        "branch_id",
        "if(is_shared, NULL, branch_id) AS owner",
        *[f"if(is_shared, {name}, NULL) AS {name}" for name in _BRANCH_LABEL_COLUMNS],
        "if(is_shared, listings, 1) AS weight",
    ).distinct()
    unshared_labels = listings.filter("NOT is_shared").selectExpr(
        "branch_id AS owner",
        f"struct({', '.join(_BRANCH_LABEL_COLUMNS)}) AS own",
        "listings",
    )
    totals = (
        join_lookup(packed_sessions, grouping_keys, ["branch_id"])
        .fillna({"weight": 1})
        .groupBy("partition_dt", "owner", *_BRANCH_LABEL_COLUMNS)
        .agg(
            expr("sum(weight) AS sessions"),
            expr("sum(weight * minutes_read) AS minutes"),
            expr("sum(if(minutes_read IS NULL, 0, weight)) AS timed_sessions"),
            expr("count(DISTINCT child_id) AS unique_readers"),
            expr("sum(if(is_auto_checkout, weight, 0)) AS by_timer"),
        )
        .withColumn(
            "avg_minutes_per_session", rounded_quotient("minutes", "timed_sessions", 1)
        )
    )
    labelled = join_lookup(totals, unshared_labels, ["owner"]).fillna({"listings": 1})
    return labelled.selectExpr(
        "partition_dt",
        *[f"coalesce({name}, own.{name}) AS {name}" for name in _BRANCH_LABEL_COLUMNS],
        "sessions * listings AS total_sessions",
        "minutes * listings AS total_minutes_read",
        "avg_minutes_per_session",
        "unique_readers",
        "by_timer * listings AS auto_checkout_sessions",
    ).orderBy(desc("partition_dt"), desc("total_sessions"))


def _count_branch_listings(branches: DataFrame) -> DataFrame:
    """Count the listings per branch and label, and flag labels shared with other branches."""
    label_cols = ", ".join(_BRANCH_LABEL_COLUMNS)
    counts = branches.groupBy("branch_id", *_BRANCH_LABEL_COLUMNS).agg(
        expr("count(*) AS listings")
    )
    is_null_label = f"coalesce({label_cols}) IS NULL"
    return counts.selectExpr(
        "*",
        f"{is_null_label} OR count(*) OVER (PARTITION BY {label_cols}) > 1 AS is_shared",
    )


def count_raw_events(events: DataFrame) -> DataFrame:
    """Compute the unsorted rows of ``bronze_health_daily``. Supports streaming input."""
    return (
        flatten_events(events)
        .groupBy("partition_dt")
        .agg(
            expr("count(*) AS raw_events"),
            expr(f"count_if({IS_CHECKOUT}) AS raw_checkout_events"),
            expr(f"count_if({IS_CHECKIN}) AS raw_checkin_events"),
            *[
                expr(f"count_if({name} IS NULL) AS missing_{name}")
                for name in MONITORED_FIELDS
            ],
        )
    )


def bronze_health_daily(events: DataFrame) -> DataFrame:
    """Count raw events and their null fields per arrival date, newest first."""
    return count_raw_events(events).orderBy(desc("partition_dt"))


def silver_health_daily(
    events: DataFrame, sessions: DataFrame, session_books: DataFrame
) -> DataFrame:
    """Reconcile daily raw checkout counts with silver session and book counts, newest first.

    ``sessions`` has one row per session. A superseded version counts as dropped on its arrival date.
    """
    checkout_counts = (
        flatten_events(events)
        .filter(IS_CHECKOUT)
        .groupBy("partition_dt")
        .agg(
            expr("count(*) AS checkouts"),
            expr("count_if(checked_in_at IS NULL) AS without_start"),
            expr("count_if(checked_out_at IS NULL) AS without_end"),
            expr("count_if(checked_out_at < checked_in_at) AS reversed"),
        )
    )
    session_counts = sessions.groupBy("partition_dt").agg(
        expr("count(session_id) AS sessions")
    )
    book_counts = session_books.groupBy("partition_dt").agg(
        expr("count(*) AS book_rows"), expr("count(DISTINCT session_id) AS with_books")
    )
    daily = checkout_counts.join(session_counts, "partition_dt", "left").join(
        book_counts, "partition_dt", "left"
    )
    return (
        daily.fillna(0)
        .selectExpr(
            "partition_dt",
            "checkouts AS bronze_checkout_events",
            "sessions AS silver_sessions",
            "checkouts - sessions AS events_dropped_in_silver",
            "without_start AS bronze_missing_checkin_time",
            "without_end AS bronze_missing_checkout_time",
            "reversed AS bronze_checkout_before_checkin",
            "book_rows AS silver_session_book_rows",
            "with_books AS silver_sessions_with_books",
        )
        .orderBy(desc("partition_dt"))
    )


def arrival_lag_daily(checkouts: DataFrame) -> DataFrame:
    """Bucket each day's checkouts by arrival lag, and count those that missed their scoring month."""
    lags = checkouts.selectExpr(
        "partition_dt",
        "datediff(date(partition_dt), date(checked_out_at)) AS lag",
        "date(checked_in_at) < trunc(date(partition_dt), 'month') AS month_is_over",
    )
    return lags.groupBy("partition_dt").agg(
        expr("count(*) AS checkouts"),
        expr("count_if(lag < 0) AS future_dated"),
        expr("count_if(lag = 0) AS same_day"),
        expr("count_if(lag BETWEEN 1 AND 7) AS late_within_week"),
        expr("count_if(lag > 7) AS late_over_week"),
        expr("max(lag) AS max_lag_days"),
        expr("count_if(month_is_over) AS after_month_end"),
    )
