"""Queries that replay historical events through a streaming job and read its output tables."""

from __future__ import annotations

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators.leaderboard import CONTEST_KEY
from storyhour.operators.star import SESSION_COLUMNS
from storyhour.queries.season import AS_OF, load_relations
from storyhour.sources.inputs import read_event_file_table
from storyhour.sources.scratch import create_scratch_folder
from storyhour.streaming.books import BookTables
from storyhour.streaming.events import BronzeHealth, EventDedup, EventIngest
from storyhour.streaming.job import StreamJob
from storyhour.streaming.leaderboard import LiveLeaderboard
from storyhour.streaming.replay import replay
from storyhour.streaming.sessions import (
    AnomalyFlags,
    BranchDaily,
    FactSessions,
    VisitPairing,
)

Job = TypeVar("Job", bound=StreamJob)


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event files into the raw and quarantine tables and return daily totals for both."""
    return _run_until_caught_up(
        EventIngest, read_event_file_table(spark, data_dir)
    ).daily_totals()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per event ID, with the partition date of the retained record."""
    job = _run_until_caught_up(EventDedup, load_relations(spark, data_dir).events)
    return job.events.read().selectExpr(
        "envelope.event_id", "event_type", "payload.session_id", "dt AS partition_dt"
    )


def stream_bronze_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's daily counts of raw events and missing fields."""
    return _run_until_caught_up(
        BronzeHealth, load_relations(spark, data_dir).events
    ).report.read()


def stream_fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session fact table maintained by the streaming job."""
    job = _run_until_caught_up(FactSessions, load_relations(spark, data_dir).events)
    return job.sessions.read().selectExpr(*SESSION_COLUMNS)


def stream_book_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book and its usage from the streaming job's dimension and bridge tables."""
    return _run_until_caught_up(
        BookTables, load_relations(spark, data_dir).events
    ).book_usage()


def stream_branch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily branch report maintained by the streaming job."""
    relations = load_relations(spark, data_dir)
    return _run_until_caught_up(
        BranchDaily, relations.events, relations.dim_branches
    ).report.read()


def stream_visit_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's visits with their status: open, closed or checkout-only."""
    job = _run_until_caught_up(VisitPairing, load_relations(spark, data_dir).events)
    return job.visits.read().drop("first_dt")


def stream_anomaly_flags(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the anomaly flags that remain active after all events are processed."""
    relations = load_relations(spark, data_dir)
    return _run_until_caught_up(
        AnomalyFlags, relations.events, relations.dim_branches, as_of
    ).flags.read()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming leaderboard's top ten per parish, age bracket and month."""
    relations = load_relations(spark, data_dir)
    job = _run_until_caught_up(
        LiveLeaderboard, relations.events, relations.children, relations.honorees
    )
    return job.leaderboard.read().select(
        *CONTEST_KEY, "parish_rank", "child_id", "total_score", "repeat_eligible"
    )


def _run_until_caught_up(
    job_cls: type[Job], history: DataFrame, *job_args: object
) -> Job:
    spark = history.sparkSession
    job = job_cls(spark, create_scratch_folder(spark, "stream"), *job_args)
    replay(job, history)
    return job
