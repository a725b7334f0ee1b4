"""Erase children's data from the stored source tables and from all derived tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from storyhour.functions.dates import format_partition_date
from storyhour.operators.relational import (
    join_lookup,
    prepend_constant_columns,
    union_all,
)
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.plans.daily_build import DailyBuild
from storyhour.plans.relations import Relations
from storyhour.plans.warehouse import STAR_TABLES, Warehouse
from storyhour.session import run_concurrently, small_splits
from storyhour.sources import schemas
from storyhour.sources.scratch import materialize, short_lived_scratch
from storyhour.sources.tables import (
    PublishedTable,
    Table,
    is_grouped_by_partition,
    get_partition_values,
)

BUILT_TABLES = (*STAR_TABLES, "monthly_scores", "monthly_rankings")
# Label set on the pending-erasure table while the derived tables are in sync with the sources.
_SETTLED = "settled"


def find_inactive_children(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the IDs of children whose latest event arrived before ``cutoff_date``."""
    last_activity = (
        events.groupBy("payload.child_id").agg(expr("max(dt) AS last_day")).dropna()
    )
    return last_activity.filter(
        col("last_day") < format_partition_date(cutoff_date)
    ).select("child_id")


class Records:
    """Manages stored copies of the sources containing child data, and their derived tables."""

    def __init__(
        self, spark: SparkSession, base_path: str, warehouse: Warehouse
    ) -> None:
        self.spark = spark
        self.warehouse = warehouse
        self.events = Table(spark, f"{base_path}/events", schemas.EVENTS, "dt")
        self.children = PublishedTable(spark, f"{base_path}/children", schemas.CHILDREN)
        self.honorees = PublishedTable(spark, f"{base_path}/honorees", schemas.HONOREES)
        self._erasing = PublishedTable(
            spark, f"{base_path}/erasing", "session_id string"
        )

    def store(self, sources: Relations) -> None:
        """Copy the events, children and honorees, then build the derived tables from the copies."""
        _replace(self._erasing, self._erasing.read())
        with small_splits(self.spark):
            run_concurrently(
                self.spark,
                lambda: self.events.replace(
                    sources.events, is_grouped_by_partition(sources.events, "dt")
                ),
                lambda: _replace(self.children, sources.children),
                lambda: _replace(self.honorees, sources.honorees),
            )
        self._build_star().build_gold()
        self._settle()

    def erase(self, children: DataFrame) -> None:
        """Delete all rows for the given children, and their sessions' events with no ``child_id``.

        Rankings are recomputed, and books logged only by these children are removed. Only raw
        partitions containing their events are rewritten, and only affected children are rescored.
        If interrupted, retry with the same IDs; the retry rescores all children.
        """
        self.events.finish_edits()
        was_in_sync = self._erasing.label() == _SETTLED
        with short_lived_scratch(self.spark):
            erased_ids = materialize(
                children.select("child_id").dropna().distinct(), "erased"
            )
            self._erase_sources(erased_ids)
            old_genres = materialize(
                self.warehouse.read("dim_books").drop("book_title"), "genres"
            )
            build = self._build_star()
            if was_in_sync:
                scores = self._restated_scores(build.relations, erased_ids, old_genres)
                build.relations = build.relations.using(monthly_scores=scores)
            build.build_gold()
        self._settle()

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` per ``relation`` and ``partition_value`` (null if unpartitioned)."""
        tables = {
            "bronze_checkouts_raw": self.events,
            "children_dim": self.children,
            "monthly_honorees": self.honorees,
            **{name: self.warehouse.table(name) for name in BUILT_TABLES},
        }
        tagged_rows = union_all(
            prepend_constant_columns(
                table.read().selectExpr(
                    f"left({table.partition_by or 'NULL'}, 10) AS part"
                ),
                relation=name,
            )
            for name, table in tables.items()
        )
        counts = tagged_rows.groupBy("relation", "part").count()
        return counts.toDF("relation", "partition_value", "row_count")

    def _erase_sources(self, children: DataFrame) -> None:
        # Persist the session IDs first: they cannot be linked to the children after the delete.
        candidates = KeyBloomFilter.of(children, ["child_id"]).caught(
            _with_ids(self.events.read())
        )
        matched = join_lookup(candidates, children, ["child_id"], "left_semi")
        _replace(
            self._erasing,
            self._erasing.read().union(matched.select("session_id")).distinct(),
        )
        delete_tasks = [
            partial(
                _replace,
                table,
                join_lookup(table.read(), children, ["child_id"], "left_anti"),
            )
            for table in (self.children, self.honorees)
        ]
        with small_splits(self.spark):
            run_concurrently(
                self.spark, lambda: self._erase_events(children), *delete_tasks
            )

    def _erase_events(self, children: DataFrame) -> None:
        sessions = self._erasing.read()
        child_filter = KeyBloomFilter.of(children, ["child_id"])
        session_filter = KeyBloomFilter.of(sessions, ["session_id"])

        def flag_candidates(events: DataFrame) -> DataFrame:
            df = session_filter.mark(
                child_filter.mark(_with_ids(events), "by_child"), "by_session"
            )
            return df.selectExpr(
                "*", "if(child_id IS NULL, by_session, by_child) AS suspect"
            )

        def verify_candidates(events: DataFrame) -> DataFrame:
            child_lookup = children.selectExpr("child_id", "true AS is_named")
            session_lookup = sessions.selectExpr("session_id", "true AS in_session")
            df = join_lookup(
                flag_candidates(events).filter("suspect"), child_lookup, ["child_id"]
            )
            erased_expr = "if(child_id IS NULL, in_session, is_named) IS TRUE AS erased"
            return join_lookup(df, session_lookup, ["session_id"]).selectExpr(
                "*", erased_expr
            )

        def drop_erased_events(events: DataFrame) -> DataFrame:
            false_positives = (
                verify_candidates(events).filter("NOT erased").select(*events.columns)
            )
            unmatched = (
                flag_candidates(events).filter("NOT suspect").select(*events.columns)
            )
            return unmatched.union(false_positives.hint("rebalance", "dt"))

        days = get_partition_values(
            verify_candidates(self.events.read()).filter("erased"), "dt"
        )
        self.events.edit_partitions(days, drop_erased_events)
        self.events.clear_staged()

    def _build_star(self) -> DailyBuild:
        sources = {
            name: getattr(self, name).read()
            for name in ("events", "children", "honorees")
        }
        build = DailyBuild(Relations(self.spark, **sources), self.warehouse)
        build.publish(*STAR_TABLES)
        return build

    def _restated_scores(
        self, current: Relations, erased_ids: DataFrame, old_genres: DataFrame
    ) -> DataFrame:
        """Return the stored scores, recomputing those that an erasure may have changed.

        This covers the erased children, the null ``child_id``, and any child who shares a session
        with an erased child or logged a book whose genre differs from ``old_genres``.
        """
        changed_books = join_lookup(
            current.dim_books,
            old_genres,
            old_genres.columns,
            "left_anti",
            nulls_match=True,
        )
        changed_entries = KeyBloomFilter.of(changed_books, ["book_key"]).caught(
            current.fact_session_books
        )
        sessions = (
            changed_entries.select("session_id").union(self._erasing.read()).dropna()
        )
        session_checkouts = KeyBloomFilter.of(sessions, ["session_id"]).caught(
            current.stage_checkouts
        )
        null_child = self.spark.sql("SELECT string(NULL) AS child_id")
        children = union_all(
            [erased_ids, null_child, session_checkouts.select("child_id")]
        ).distinct()
        child_filter = KeyBloomFilter.of(materialize(children, "touched"), ["child_id"])
        checkouts = child_filter.caught(current.stage_checkouts)
        entries = KeyBloomFilter.of(checkouts, ["session_id"]).caught(
            current.fact_session_books
        )
        rescored = current.using(
            stage_checkouts=checkouts, fact_session_books=entries
        ).monthly_scores
        return child_filter.passed(self.warehouse.read("monthly_scores")).unionByName(
            rescored
        )

    def _settle(self) -> None:
        _replace(self._erasing, self._erasing.read().limit(0), _SETTLED)


def _with_ids(events: DataFrame) -> DataFrame:
    return events.select("*", "payload.child_id", "payload.session_id")


def _replace(table: PublishedTable, rows: DataFrame, label: str | None = None) -> None:
    table.publish(rows, label)
    table.clear_standby()
