"""Anomaly flags for coordinators: session spikes, silent branches and days dominated by one child.

Detection starts from ``branch_days``, which aggregates sessions to one row per branch and day.
This avoids skew from busy branches and bounds every per-branch window by the number of calendar
days.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from storyhour.functions.dates import format_partition_date, list_partition_dates
from storyhour.functions.packing import pack_id, unpack_id
from storyhour.functions.rounding import rounded_quotient
from storyhour.operators.relational import (
    join_lookup,
    union_all,
    with_columns_evaluated_once,
)

FLAG_TYPES = ("SPIKE", "SILENCE", "CHILD_CONCENTRATION")
# The session columns that all flags are computed from.
SESSION_FIELDS = ("partition_dt", "branch_id", "child_id")
BRANCH_DAY_KEY = ("partition_dt", "branch_id")
BRANCH_COLUMNS = ("branch_id", "branch_name", "parish")
FLAG_COLUMNS = (
    "partition_dt",
    *BRANCH_COLUMNS,
    "flag_type",
    "sessions_on_day",
    "rolling_avg_28d",
    "spike_ratio",
    "top_child_id",
    "top_child_sessions",
    "top_child_pct",
    "notes",
)

# Message templates for the notes column shown to coordinators.
SPIKE_NOTE = "%s sessions vs 28-day avg of %s (%sx baseline)"
SILENCE_NOTE = "No sessions recorded at %s on %s despite activity in the past %s days"
CONCENTRATION_NOTE = "Child %s accounts for %s of %s sessions (%s%%)"


def child_days(sessions: DataFrame) -> DataFrame:
    """Count ``visits`` per child, branch and day. Null child ids are grouped as one child."""
    packed_ids = [
        pack_id("branch_id").alias("branch"),
        pack_id("child_id").alias("child"),
    ]
    counts = sessions.groupBy("partition_dt", *packed_ids).agg(
        expr("count(*) AS visits")
    )
    # Block predicate pushdown on the ids so all consumers of the counts in a plan reuse one shuffle.
    unpacked_ids = {"branch_id": unpack_id("branch"), "child_id": unpack_id("child")}
    return with_columns_evaluated_once(counts, **unpacked_ids).select(
        *SESSION_FIELDS, "visits"
    )


def branch_days(visits: DataFrame) -> DataFrame:
    """Aggregate ``child_days`` by branch and day into sessions, readers and top-child sessions."""
    daily_stats = visits.groupBy(
        "partition_dt", pack_id("branch_id").alias("branch")
    ).agg(
        expr("sum(visits) AS sessions"),
        expr("count(child_id) AS unique_children"),
        expr("max(visits) AS top_child_sessions"),
    )
    # Wrap the metrics in a struct so they are shuffled once, whichever columns each detector reads.
    metrics = struct(unpack_id("branch").alias("branch_id"), *daily_stats.columns[2:])
    return daily_stats.select("partition_dt", inline(array(metrics)))


def top_children(
    visits: DataFrame, share: float = 0.5, min_sessions: int = 4
) -> DataFrame:
    """Return the ``child_days`` with the most sessions per non-null branch and day, including ties.

    A row is ``flagged`` if the day has at least ``min_sessions`` sessions and the child accounts
    for at least ``share`` of them.
    """
    branch_visits = visits.filter("branch_id IS NOT NULL")
    daily_stats = (
        branch_visits.groupBy(*BRANCH_DAY_KEY, "visits")
        .count()
        .groupBy(*BRANCH_DAY_KEY)
        .agg(
            expr("max(visits) AS top_child_sessions"),
            expr("sum(visits * count) AS sessions_on_day"),
            expr("max_by(count, visits) AS tied_children"),
        )
    )
    return _with_top_children(daily_stats, branch_visits).select(
        *BRANCH_DAY_KEY,
        "top_child_id",
        "top_child_sessions",
        "sessions_on_day",
        "tied_children",
        "top_child_pct",
        _is_concentrated(share, min_sessions).alias("flagged"),
    )


def _is_concentrated(share: float, min_sessions: int) -> Column:
    if not 0 <= share <= 1:
        raise ValueError("a share lies between 0 and 1")
    # Use a decimal so a share such as 0.3 is compared exactly.
    threshold = lit(Decimal(str(share))) * col("sessions_on_day")
    return (col("sessions_on_day") >= min_sessions) & (
        col("top_child_sessions") >= threshold
    )


def _with_top_children(daily_stats: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each branch day to every child whose visit count equals its ``top_child_sessions``."""
    renamed = visits.withColumnsRenamed(
        {"child_id": "top_child_id", "visits": "top_child_sessions"}
    )
    top_rows = join_lookup(
        renamed,
        daily_stats,
        [*BRANCH_DAY_KEY, "top_child_sessions"],
        "inner",
        nulls_match=True,
    )
    percentage = rounded_quotient("top_child_sessions * 100", "sessions_on_day", 1)
    return top_rows.withColumn("top_child_pct", percentage)


def join_branch_labels(daily_stats: DataFrame, branches: DataFrame) -> DataFrame:
    """Join each branch day to every distinct name and parish listed for it in ``branches``.

    ``sessions_on_day`` counts each session once per ``branches`` row with that id, name and parish.
    """
    label_counts = branches.groupBy(*BRANCH_COLUMNS).agg(expr("count(*) AS listings"))
    return join_lookup(daily_stats, label_counts, ["branch_id"]).selectExpr(
        "* EXCEPT (sessions, listings)",
        "sessions * coalesce(listings, 1) AS sessions_on_day",
    )


def compute_rolling_baseline(
    labelled_days: DataFrame, window_rows: int = 28
) -> DataFrame:
    """Compute each branch's rolling mean of sessions over its previous ``window_rows`` active days."""
    order_by = [
        asc_nulls_last(name) for name in ("partition_dt", "branch_name", "parish")
    ]
    window = (
        Window.partitionBy("branch_id").orderBy(*order_by).rowsBetween(-window_rows, -1)
    )
    counts = labelled_days.selectExpr(
        "partition_dt", *BRANCH_COLUMNS, "sessions_on_day", "unique_children"
    )
    return _with_baseline(counts, window)


def _with_baseline(counts: DataFrame, window: WindowSpec) -> DataFrame:
    totals = counts.withColumns(
        {"past": F.sum("sessions_on_day").over(window), "days": count("*").over(window)}
    )
    return totals.withColumn(
        "rolling_avg_28d", rounded_quotient("past", "days", 2)
    ).selectExpr("* EXCEPT (past, days)", "days AS days_in_window")


def _filter_spikes(
    baseline: DataFrame, ratio: float, min_sessions: int, min_history: int
) -> DataFrame:
    """Keep days that reach ``ratio`` times their rounded mean, added as the exact decimal ``mean``."""
    decimal_baseline = baseline.withColumn(
        "mean", expr("CAST(rolling_avg_28d AS decimal(18, 2))")
    )
    spikes = decimal_baseline.filter(
        f"sessions_on_day >= {min_sessions:d} AND days_in_window >= {min_history:d}"
        f" AND mean > 0 AND sessions_on_day >= {ratio:f} * mean"
    )
    return spikes.withColumn("spike_ratio", _spike_ratio(places=2))


def _spike_ratio(places: int) -> Column:
    return rounded_quotient("sessions_on_day * 100", "mean * 100", places)


def detect_spikes(
    baseline: DataFrame, ratio: float = 3.0, min_sessions: int = 5, min_history: int = 7
) -> DataFrame:
    """Flag days from ``compute_rolling_baseline`` that reach ``ratio`` times their baseline.

    ``min_sessions`` and ``min_history`` suppress false positives from low-volume and new branches.
    """
    note = format_string(
        SPIKE_NOTE,
        "sessions_on_day",
        expr("regexp_replace(string(mean), '0$', '')"),
        _spike_ratio(places=1).cast("decimal(18, 1)"),
    )
    return (
        _filter_spikes(baseline, ratio, min_sessions, min_history)
        .withColumn("notes", note)
        .selectExpr(
            "partition_dt",
            *BRANCH_COLUMNS,
            "'SPIKE' AS flag_type",
            "sessions_on_day",
            "rolling_avg_28d",
            "spike_ratio",
            "notes",
        )
    )


def detect_spikes_calendar(
    daily_stats: DataFrame,
    window_days: int = 28,
    ratio: float = 3.0,
    min_sessions: int = 5,
    min_history: int = 7,
) -> DataFrame:
    """Flag spikes using a calendar-day window, which excludes old activity from the baseline."""
    epoch_day = expr("unix_date(date(partition_dt))")
    window = (
        Window.partitionBy("branch_id")
        .orderBy(epoch_day)
        .rangeBetween(-window_days, -1)
    )
    counts = daily_stats.filter("branch_id IS NOT NULL").withColumnRenamed(
        "sessions", "sessions_on_day"
    )
    return _filter_spikes(
        _with_baseline(counts, window), ratio, min_sessions, min_history
    ).selectExpr(
        *BRANCH_DAY_KEY,
        "sessions_on_day",
        "days_in_window",
        "rolling_avg_28d",
        "spike_ratio",
    )


def detect_silence(
    labelled_days: DataFrame, as_of: date, active_days: int = 28, recent_days: int = 7
) -> DataFrame:
    """Flag recently active branches on recent days when they had no sessions but others did.

    Sessions with a null branch id do not count as activity for any branch, so the null branch is
    flagged on every day checked.
    """
    active_from = format_partition_date(as_of, active_days)
    check_from = format_partition_date(as_of, recent_days)
    check_dates = expr(
        f"collect_set(if(partition_dt >= '{check_from}', partition_dt, NULL))"
    )
    recent_activity = labelled_days.filter(
        f"partition_dt >= '{min(active_from, check_from)}'"
    )
    missing_dates = "if(branch_id IS NULL, tested, array_except(tested, open_days))"
    silent_days = (
        recent_activity.groupBy(*BRANCH_COLUMNS)
        .agg(check_dates.alias("open_days"), expr("max(partition_dt) AS last_day"))
        .filter(f"last_day >= '{active_from}'")
        .withColumn("tested", recent_activity.agg(check_dates).scalar())
        .selectExpr(*BRANCH_COLUMNS, f"explode({missing_dates}) AS partition_dt")
    )
    note = format_string(SILENCE_NOTE, "branch_name", "partition_dt", lit(active_days))
    return silent_days.withColumn(
        "notes", when(isnotnull("branch_name"), note)
    ).selectExpr(
        "partition_dt",
        *BRANCH_COLUMNS,
        "'SILENCE' AS flag_type",
        "0L AS sessions_on_day",
        "notes",
    )


def detect_silence_calendar(
    daily_stats: DataFrame, as_of: date, active_days: int = 28, recent_days: int = 7
) -> DataFrame:
    """Flag silent branches on every recent calendar day, so total outages are also detected."""
    active_from = format_partition_date(as_of, active_days)
    check_from = format_partition_date(as_of, recent_days)
    check_dates = lit(list_partition_dates(date.fromisoformat(check_from), as_of))
    recent_activity = daily_stats.filter(
        f"partition_dt BETWEEN '{min(active_from, check_from)}' AND '{format_partition_date(as_of)}'"
    )
    open_days = expr("collect_set(partition_dt) AS open_days")
    return (
        recent_activity.groupBy("branch_id")
        .agg(open_days)
        .filter(f"branch_id IS NOT NULL AND array_max(open_days) >= '{active_from}'")
        .withColumn("open_anywhere", recent_activity.agg(open_days).scalar())
        .withColumn("partition_dt", explode(array_except(check_dates, "open_days")))
        .selectExpr(
            *BRANCH_DAY_KEY,
            "NOT array_contains(open_anywhere, partition_dt) AS total_outage",
        )
    )


def detect_concentration(
    labelled_days: DataFrame,
    visits: DataFrame,
    share: float = 0.5,
    min_sessions: int = 4,
) -> DataFrame:
    """Flag each top child of a branch day who accounts for at least ``share`` of its sessions.

    This may indicate a child or helper logging visits to climb the leaderboard. ``visits`` must be
    the ``child_days`` output for the same sessions.
    """
    concentrated_days = labelled_days.filter(
        isnotnull("branch_id") & _is_concentrated(share, min_sessions)
    )
    flags = _with_top_children(concentrated_days, visits)
    note = format_string(
        CONCENTRATION_NOTE,
        "top_child_id",
        "top_child_sessions",
        "sessions_on_day",
        "top_child_pct",
    )
    return flags.withColumn("notes", when(isnotnull("top_child_id"), note)).selectExpr(
        "partition_dt",
        *BRANCH_COLUMNS,
        "'CHILD_CONCENTRATION' AS flag_type",
        "sessions_on_day",
        "top_child_id",
        "top_child_sessions",
        "top_child_pct",
        "notes",
    )


def anomaly_flags(
    labelled_days: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Union all three flag types, with nulls in the columns that a type does not use."""
    flag_dfs = [
        detect_spikes(compute_rolling_baseline(labelled_days)),
        detect_silence(labelled_days, as_of),
        detect_concentration(labelled_days, visits),
    ]
    return union_all(flag_dfs).selectExpr(*FLAG_COLUMNS)


def anomaly_report(
    labelled_days: DataFrame, visits: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the daily report of all flags, timestamped with ``as_of``, most recent day first."""
    flagged_at = lit(as_of.strftime("%Y-%m-%d %H:%M:%S"))
    return (
        anomaly_flags(labelled_days, visits, as_of)
        .withColumn("flagged_at", flagged_at)
        .orderBy(desc("partition_dt"), "flag_type", asc_nulls_last("branch_name"))
    )


def detect_branch_outages(
    sessions: DataFrame, as_of: date, min_days: int = 3
) -> DataFrame:
    """Find each branch's gaps of at least ``min_days`` consecutive days with no ingested sessions.

    ``sessions_held`` counts sessions that occurred during a gap but were ingested outside it.
    A nonzero count means the branch was offline; zero means it was probably closed.
    """
    as_of_sql = f"DATE '{format_partition_date(as_of)}'"
    events = sessions.filter("branch_id IS NOT NULL").selectExpr(
        "branch_id",
        "stack(2, date(partition_dt), true, date(checked_in_at), false) AS (day, is_arrival)",
    )
    daily_activity = (
        events.filter(f"day <= {as_of_sql}")
        .groupBy("branch_id", "day")
        .agg(expr("any(is_arrival) AS heard"), expr("count_if(NOT is_arrival) AS held"))
    )
    # A gap spans the days between two consecutive ingestion days. Its session count is the
    # increase between them in the running total of sessions on days without ingestion.
    gap_sessions_sql = "sum(if(heard, 0, held))"
    branch_window = "OVER (PARTITION BY branch_id ORDER BY day)"
    ingestion_days = daily_activity.selectExpr(
        "*",
        f"{gap_sessions_sql} {branch_window} AS so_far",
        f"{gap_sessions_sql} OVER (PARTITION BY branch_id) AS in_all",
    ).filter("heard")
    gaps = ingestion_days.selectExpr(
        "branch_id",
        "day + 1 AS first_day",
        f"coalesce(lead(day - 1) {branch_window}, {as_of_sql}) AS last_day",
        f"coalesce(lead(so_far) {branch_window}, in_all) - so_far AS sessions_held",
    )
    return gaps.selectExpr(
        "* EXCEPT (sessions_held)",
        "datediff(last_day, first_day) + 1 AS silent_days",
        f"last_day = {as_of_sql} AS ongoing",
        "sessions_held",
    ).filter(f"silent_days >= {max(min_days, 1):d}")
