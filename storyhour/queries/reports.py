"""Daily and monthly reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators import insights, reports
from storyhour.plans.daily_build import REPORTS
from storyhour.plans.overview import operations_overview
from storyhour.queries.season import AS_OF, load_relations
from storyhour.sources.scratch import materialize
from storyhour.sources.tables import publish_views


def branch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, minutes, readers and auto-checkouts per branch and day."""
    return load_relations(spark, data_dir).branch_daily


def bronze_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events and missing fields per arrival date."""
    return load_relations(spark, data_dir).bronze_health_daily


def silver_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's raw checkouts with the resulting session and book rows."""
    return load_relations(spark, data_dir).silver_health_daily


def arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checkout arrival lag per day."""
    return reports.arrival_lag_daily(load_relations(spark, data_dir).stage_checkouts)


def operations_overview_sql(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the four reports as views, and query them with SQL to build the daily overview."""
    relations = load_relations(spark, data_dir, as_of)
    # Three of the reports read the sessions, so materialize the columns they need once.
    sessions = relations.sessions("session_id", *reports.BRANCH_REPORT_FIELDS)
    relations = relations.using(fact_sessions=materialize(sessions, "sessions"))
    publish_views({name: relations[name] for name in REPORTS})
    return operations_overview(spark)


def region_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sessions, minutes and exact reader counts by branch, parish, county and overall."""
    relations = load_relations(spark, data_dir)
    sessions = relations.sessions(
        "partition_dt", "branch_id", "child_id", "minutes_read"
    )
    return insights.build_region_monthly_rollup(sessions, relations.dim_branches)


def top_books_by_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most widely read books per parish and month."""
    relations = load_relations(spark, data_dir)
    return insights.get_top_books_by_parish(
        relations.fact_session_books, relations.dim_books, relations.dim_branches
    )


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in later months for each monthly cohort of new readers."""
    sessions = load_relations(spark, data_dir).sessions("child_id", "checked_in_at")
    return insights.compute_reader_retention(sessions)
