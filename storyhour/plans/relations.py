"""Define how the pipeline's relations are derived from its four sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators import (
    anomalies,
    leaderboard,
    metrics,
    reports,
    scoring,
    staging,
    star,
)
from storyhour.session import run_concurrently
from storyhour.sources import inputs
from storyhour.sources.inputs import SourceLocations
from storyhour.sources.scratch import materialize
from storyhour.sources.tables import is_grouped_by_partition

_SOURCES = ("events", "children", "honorees", "dim_branches")
_FACTS = ("fact_sessions", "fact_session_books")


class Relations:
    """Exposes each pipeline relation as a DataFrame that is built lazily on first access.

    A DataFrame passed in ``overrides`` replaces the relation of that name, including in all
    downstream relations. Jobs use this to make later steps read tables they have already written.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: SourceLocations | None = None,
        as_of: datetime | None = None,
        **overrides: DataFrame,
    ) -> None:
        for name in overrides:
            if not isinstance(getattr(Relations, name, None), cached_property):
                raise ValueError(f"there is no relation named {name!r}")
        self.spark = spark
        self.sources = sources
        self.as_of = as_of or datetime.now()
        self._given: Mapping[str, DataFrame] = overrides
        vars(self).update(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def using(self, **overrides: DataFrame) -> Relations:
        """Return a copy with additional overrides, reusing any sources that are already loaded."""
        loaded_sources = {
            name: df for name, df in vars(self).items() if name in _SOURCES
        }
        return Relations(
            self.spark,
            self.sources,
            self.as_of,
            **{**loaded_sources, **self._given, **overrides},
        )

    def computing_once(self, *names: str) -> Relations:
        """Return a copy with the named relations materialized concurrently to avoid recomputation."""
        write_tasks = [partial(materialize, self[name], name) for name in names]
        return self.using(
            **dict(zip(names, run_concurrently(self.spark, *write_tasks)))
        )

    def sessions(self, *columns: str, in_place: bool = False) -> DataFrame:
        """Return the deduplicated sessions, computing only the requested columns."""
        if "fact_sessions" in self._given and set(columns) <= set(star.SESSION_COLUMNS):
            return self.fact_sessions.selectExpr(*columns)
        return star.fact_sessions(self.stage_checkouts, columns, in_place)

    def to_store(self, name: str) -> DataFrame:
        """Return a relation with a plan suited to a single write, favouring scans over shuffles."""
        if name == "fact_sessions":
            return self.sessions(*star.SESSION_COLUMNS, in_place=True)
        return self[name]

    def is_grouped(self, name: str) -> bool:
        """Return whether ``to_store(name)`` can be written to its partitions without a shuffle."""
        # There are few monthly partitions, so every task can afford to write a file to each.
        if name in ("monthly_scores", "monthly_rankings"):
            return True
        return name in _FACTS and name not in self._given and self._events_lie_by_day

    @cached_property
    def _events_lie_by_day(self) -> bool:
        return is_grouped_by_partition(self.events, "dt")

    # Sources.

    @cached_property
    def events(self) -> DataFrame:
        return inputs.read_events(self.spark, *self.sources.events)

    @cached_property
    def children(self) -> DataFrame:
        return inputs.read_children(self.spark, *self.sources.children)

    @cached_property
    def honorees(self) -> DataFrame:
        return inputs.read_honorees(self.spark, *self.sources.honorees)

    @cached_property
    def dim_branches(self) -> DataFrame:
        branches = self.sources.branches
        return inputs.read_branches(self.spark, branches.path, branches.format)

    # Staging and the star schema.

    @cached_property
    def stage_checkouts(self) -> DataFrame:
        return staging.stage_checkouts(self.events)

    @cached_property
    def stage_checkout_events(self) -> DataFrame:
        return staging.stage_checkout_events(self.events)

    @cached_property
    def fact_sessions(self) -> DataFrame:
        return star.fact_sessions(self.stage_checkouts)

    @cached_property
    def dim_books(self) -> DataFrame:
        return star.dim_books(self.stage_checkout_events)

    @cached_property
    def fact_session_books(self) -> DataFrame:
        return star.fact_session_books(self.stage_checkout_events)

    # Scores and rankings.

    @cached_property
    def monthly_metrics(self) -> DataFrame:
        return metrics.monthly_metrics(
            self.stage_checkouts, self.children, self.fact_session_books, self.dim_books
        )

    @cached_property
    def monthly_scores(self) -> DataFrame:
        return scoring.monthly_scores(self.monthly_metrics)

    @cached_property
    def monthly_scores_deduped(self) -> DataFrame:
        sessions = self.sessions(
            "session_id", "child_id", "checked_in_at", *metrics.PROFILE_FIELDS
        )
        return scoring.monthly_scores(
            metrics.compute_deduped_monthly_metrics(
                sessions, self.children, self.fact_session_books, self.dim_books
            )
        )

    @cached_property
    def monthly_rankings(self) -> DataFrame:
        return leaderboard.monthly_rankings(self.monthly_scores, self.honorees)

    # Reports.

    @cached_property
    def branch_daily(self) -> DataFrame:
        return reports.branch_daily(
            self.sessions(*reports.BRANCH_REPORT_FIELDS), self.dim_branches
        )

    @cached_property
    def bronze_health_daily(self) -> DataFrame:
        return reports.bronze_health_daily(self.events)

    @cached_property
    def silver_health_daily(self) -> DataFrame:
        sessions = self.sessions("session_id", "partition_dt")
        return reports.silver_health_daily(
            self.events, sessions, self.fact_session_books
        )

    @cached_property
    def child_days(self) -> DataFrame:
        return anomalies.child_days(self.sessions(*anomalies.SESSION_FIELDS))

    @cached_property
    def branch_days(self) -> DataFrame:
        return anomalies.branch_days(self.child_days)

    @cached_property
    def labelled_days(self) -> DataFrame:
        return anomalies.join_branch_labels(self.branch_days, self.dim_branches)

    @cached_property
    def anomaly_report(self) -> DataFrame:
        return anomalies.anomaly_report(self.labelled_days, self.child_days, self.as_of)
