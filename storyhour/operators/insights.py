"""Monthly programme summaries: regional rollups, top books and reader retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from storyhour.functions.dates import format_month
from storyhour.operators.relational import join_lookup, top_n_per_group


def get_branch_regions(branches: DataFrame) -> DataFrame:
    """Return one county and parish per branch, so duplicate rows cause no double counting."""
    return branches.groupBy("branch_id").agg(
        expr("max(county) AS county"), expr("max(parish) AS parish")
    )


def build_region_monthly_rollup(sessions: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up monthly sessions, minutes and exact reader counts by branch, parish, county and overall."""
    # Pre-aggregate sessions by reader, because the rollup replicates its input once per level.
    month = format_month("partition_dt").alias("month")
    reader_totals = sessions.groupBy(month, "branch_id", "child_id").agg(
        expr("count(*) AS sessions"), expr("sum(minutes_read) AS minutes")
    )
    group_columns = ["month", "county", "parish", "branch_id"]
    level_sql = """
        CASE WHEN grouping(county) = 1 THEN 'all'
             WHEN grouping(parish) = 1 THEN 'county'
             WHEN grouping(branch_id) = 1 THEN 'parish'
             ELSE 'branch'
        END AS level"""
    totals = (
        join_lookup(reader_totals, get_branch_regions(branches), ["branch_id"])
        .groupingSets([group_columns[:depth] for depth in (4, 3, 2, 1)], *group_columns)
        .agg(
            expr(level_sql),
            expr("sum(sessions) AS total_sessions"),
            expr("sum(minutes) AS total_minutes_read"),
            expr("count(DISTINCT child_id) AS unique_readers"),
        )
    )
    return totals.selectExpr("month", "level", "* EXCEPT (month, level)")


def get_top_books_by_parish(
    session_books: DataFrame, books: DataFrame, branches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` books by distinct readers for each month and branch parish."""
    entries = session_books.filter("child_id IS NOT NULL")
    book_counts = (
        join_lookup(entries, get_branch_regions(branches), ["branch_id"])
        .groupBy(format_month("partition_dt").alias("month"), "parish", "book_key")
        .agg(
            expr("count(DISTINCT child_id) AS readers"),
            expr("count(DISTINCT session_id) AS sessions"),
        )
    )
    sort_order = [desc("readers"), desc("sessions"), asc("book_key")]
    top_books = top_n_per_group(
        book_counts, ["month", "parish"], sort_order, top_n, "book_rank"
    )
    return top_books.join(books, "book_key").selectExpr(
        "month", "parish", "book_rank", *books.columns, "readers", "sessions"
    )


def compute_reader_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of readers, grouped by their first active month."""
    readers = (
        sessions.filter("child_id IS NOT NULL")
        .groupBy("child_id")
        .agg(expr("collect_set(trunc(date(checked_in_at), 'month')) AS months"))
    )
    cohort_activity = (
        readers.selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS month"
        )
        .groupBy("cohort_month", "month")
        .agg(expr("count(*) AS active_readers"))
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    return cohort_activity.selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since",
        "max(active_readers) OVER (PARTITION BY cohort_month) AS cohort_size",
        "active_readers",
    ).withColumn("retention", expr("active_readers / cohort_size"))
