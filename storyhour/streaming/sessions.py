"""Streaming jobs with one state row per session, and the reports derived from them.

The state also tracks every day on which a session was seen. Each batch uses these days to prune
the stored partitions it is compared against, and rewrites only the partitions that changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from storyhour.functions.packing import encode_sortable_ids, decode_sortable_ids
from storyhour.operators import anomalies, reports, staging, star
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.plans.merges import (
    filter_sessions_seen_on,
    session_table,
    get_stored_versions,
    upsert_sessions,
)
from storyhour.session import cached, run_concurrently
from storyhour.sources import paths, schemas
from storyhour.sources.scratch import materialize, short_lived_scratch
from storyhour.sources.tables import PublishedTable, Table, get_partition_values
from storyhour.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

_DAYS_SEEN = "collect_set(partition_dt) AS days_seen"


def _store_changes(table: Table, batch: DataFrame, journal_path: str) -> list[str]:
    """Upsert a batch of sessions into a date-partitioned table and return the changed days.

    The days are first recorded in a write-ahead log at ``journal_path``. A retried batch may find
    fewer changes or none, but must still refresh downstream tables for the days originally written.
    """
    table.finish_edits()
    partition_col = table.partition_by
    journal = Table(table.spark, journal_path, f"{partition_col} string")
    with short_lived_scratch(table.spark):
        # A plan that reads an aggregated batch twice misses its cache and updates the state again.
        sessions = materialize(batch, "batch")
        if not paths.exists(table.spark, f"{journal_path}/_NOTED"):
            candidate_rows = table.read(
                get_partition_values(sessions, explode("days_seen"))
            )
            possible_updates = filter_sessions_seen_on(sessions, table.partitions())
            with cached(
                get_stored_versions(candidate_rows, possible_updates)
            ) as stored:
                journal.replace(
                    _symmetric_difference(stored, sessions)
                    .select(partition_col)
                    .distinct()
                )
            paths.touch(table.spark, f"{journal_path}/_NOTED")
        changed_days = get_partition_values(journal.read(), partition_col)
        upsert_sessions(
            table, sessions.filter(col(partition_col).isin(changed_days)), changed_days
        )
    return changed_days


def _symmetric_difference(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return rows found in only one input. A Bloom filter lets new sessions skip the comparison."""
    bloom_filter = KeyBloomFilter.of(stored, ["session_id"])
    incoming = batch.select(*stored.columns)
    version_counts = (
        bloom_filter.caught(incoming).union(stored).groupBy(*stored.columns).count()
    )
    return (
        version_counts.filter("count = 1")
        .drop("count")
        .union(bloom_filter.passed(incoming))
    )


class FactSessions(StreamJob):
    """Upsert the highest-precedence version of each session into a date-partitioned table."""

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sessions = session_table(spark, f"{folder}/fact_sessions")

    def transform(self, source: DataFrame) -> DataFrame:
        versions = encode_sortable_ids(staging.stage_checkouts(source)).groupBy(
            "session_id"
        )
        deduplicated = versions.agg(
            F.max(star.version_precedence_key()).alias("winner"), expr(_DAYS_SEEN)
        )
        return decode_sortable_ids(star.unpack_precedence_key(deduplicated, "winner"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = _store_changes(
            self.sessions, batch, f"{self.folder}/changed_days/{batch_id}"
        )
        self.days_changed(days, batch_id)

    def days_changed(self, days: list[str], batch_id: int) -> None:
        """Hook for refreshing downstream tables after the sessions for ``days`` are written."""


class BranchDaily(FactSessions):
    """Maintain the daily branch report, recomputing only the days whose sessions changed."""

    def __init__(self, spark: SparkSession, folder: str, branches: DataFrame) -> None:
        super().__init__(spark, folder)
        self.branches = branches
        self.report = Table(
            spark, f"{folder}/branch_daily", schemas.BRANCH_DAILY, "partition_dt"
        )

    def days_changed(self, days: list[str], batch_id: int) -> None:
        updated_report = reports.branch_daily(self.sessions.read(days), self.branches)
        # This shuffle replaces the report's sort, since a stored table does not preserve row order.
        with cached(updated_report.hint("rebalance", "partition_dt")) as rebalanced:
            self.report.replace_partitions(days, rebalanced, grouped=True)


class AnomalyFlags(FactSessions):
    """Maintain the active anomaly flags, retracting those that later events invalidate.

    Only changed days are re-aggregated. A changed day affects the baselines of later days, so all
    flags are then recomputed from the summaries, which have one row per branch and day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, branches: DataFrame, as_of: date
    ) -> None:
        super().__init__(spark, folder)
        self.branches = branches
        self.as_of = as_of
        self.summaries = Table(
            spark, f"{folder}/branch_days", schemas.BRANCH_DAYS, "partition_dt"
        )
        self.leaders = Table(
            spark, f"{folder}/top_children", schemas.CHILD_DAYS, "partition_dt"
        )
        self.flags = PublishedTable(
            spark, f"{folder}/anomaly_flags", schemas.ANOMALY_FLAGS
        )

    def days_changed(self, days: list[str], batch_id: int) -> None:
        with cached(anomalies.child_days(self.sessions.read(days))) as child_days:
            self._summarise(days, child_days)
        labelled_summaries = anomalies.join_branch_labels(
            self.summaries.read(), self.branches
        )
        flags = anomalies.anomaly_flags(
            labelled_summaries, self.leaders.read(), self.as_of
        )
        self.flags.publish(flags, batch_id)

    def _summarise(self, days: list[str], child_days: DataFrame) -> None:
        # Keep low-volume days too, because a duplicate branch row doubles their counts in the join.
        top_children = (
            anomalies.top_children(child_days, min_sessions=1)
            .filter("flagged")
            .withColumnsRenamed(
                {"top_child_id": "child_id", "top_child_sessions": "visits"}
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.summaries.replace_partitions(
                days, anomalies.branch_days(child_days)
            ),
            lambda: self.leaders.replace_partitions(days, top_children),
        )


class VisitPairing(StreamJob):
    """Match check-ins with checkouts in any order, storing visit status by first-seen date."""

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.visits = Table(spark, f"{folder}/visits", schemas.VISITS, "first_dt")

    def transform(self, source: DataFrame) -> DataFrame:
        is_checkin = staging.IS_CHECKIN
        is_checkout = staging.IS_VALID_CHECKOUT
        visits = (
            staging.with_parsed_timestamps(staging.flatten_events(source))
            .filter(f"session_id IS NOT NULL AND ({is_checkin} OR {is_checkout})")
            .groupBy("session_id")
            .agg(
                expr(f"min(if({is_checkin}, started_at, NULL)) AS checked_in_at"),
                expr(f"max(if({is_checkout}, ended_at, NULL)) AS checked_out_at"),
                expr(f"count_if({is_checkin}) AS checkins"),
                expr(f"count_if({is_checkout}) AS checkouts"),
                expr(_DAYS_SEEN),
            )
        )
        status_expr = """
            CASE WHEN checkouts = 0 THEN 'open'
                 WHEN checkins = 0 THEN 'checkout_only'
                 ELSE 'closed'
            END AS status"""
        return visits.selectExpr("*", status_expr, "array_min(days_seen) AS first_dt")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        _store_changes(self.visits, batch, f"{self.folder}/changed_days/{batch_id}")
