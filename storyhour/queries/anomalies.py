"""Anomaly flags and branch outages."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators import anomalies
from storyhour.queries.season import AS_OF, load_relations


def anomaly_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the coordinators' daily report of spike, inactivity and concentration anomalies."""
    return (
        load_relations(spark, data_dir, as_of)
        .computing_once("child_days")
        .anomaly_report
    )


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's daily session count and the mean over its previous 28 active days."""
    return anomalies.compute_rolling_baseline(
        load_relations(spark, data_dir).labelled_days
    )


def detect_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a branch's session count is at least three times its rolling baseline."""
    return anomalies.detect_spikes(rolling_baseline(spark, data_dir))


def detect_spikes_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes using a baseline of the branch's active days in the last 28 calendar days."""
    return anomalies.detect_spikes_calendar(load_relations(spark, data_dir).branch_days)


def detect_silence(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find recent days when a recently active branch logged no sessions but other branches did."""
    return anomalies.detect_silence(
        load_relations(spark, data_dir).labelled_days, as_of
    )


def detect_silence_calendar(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find branches with no sessions for each recent calendar day, including total outages."""
    return anomalies.detect_silence_calendar(
        load_relations(spark, data_dir).branch_days, as_of
    )


def detect_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when one child accounts for at least half of a branch's sessions."""
    relations = load_relations(spark, data_dir).computing_once("child_days")
    return anomalies.detect_concentration(relations.labelled_days, relations.child_days)


def branch_day_top_children(
    spark: SparkSession, data_dir: str, share: float = 0.3
) -> DataFrame:
    """Return the top children by sessions per branch and day, flagging those reaching ``share``."""
    child_days = load_relations(spark, data_dir).computing_once("child_days").child_days
    return anomalies.top_children(child_days, share)


def branch_outage_runs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find each branch's consecutive days without data, with the sessions held during each gap."""
    sessions = load_relations(spark, data_dir).sessions(
        "branch_id", "partition_dt", "checked_in_at"
    )
    return anomalies.detect_branch_outages(sessions, as_of)
