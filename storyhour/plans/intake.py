"""Ingest pending event, registration and approval files into the build's input tables.

Ingestion is idempotent. Rejected input is quarantined until a valid file with the same path
replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from storyhour.operators.relational import (
    first_per_group,
    join_lookup,
    upsert_by_key,
    union_all,
)
from storyhour.plans.daily_build import DailyBuild
from storyhour.plans.relations import Relations
from storyhour.plans.warehouse import STAR_TABLES, Warehouse
from storyhour.session import cached, run_concurrently
from storyhour.sources import json_files, schemas
from storyhour.sources.inputs import WaitingFiles
from storyhour.sources.scratch import materialize, short_lived_scratch
from storyhour.sources.tables import (
    PublishedTable,
    Table,
    is_grouped_by_partition,
    get_partition_values,
)

LINE_KEY = ("file_path", "line_number")
_STORED_EVENTS_SCHEMA = (
    f"file_path string, line_number int, is_recovered boolean, {schemas.EVENTS}"
)
_STORED_REJECTS_SCHEMA = f"line_number int, {json_files.REJECTED_LINES_SCHEMA}"


class Intake:
    """Ingests pending files into input and quarantine tables under one base path."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.events = Table(spark, f"{base_path}/events", _STORED_EVENTS_SCHEMA, "dt")
        self.children = PublishedTable(spark, f"{base_path}/children", schemas.CHILDREN)
        self.honorees = PublishedTable(spark, f"{base_path}/honorees", schemas.HONOREES)
        self.rejected_lines = Table(
            spark, f"{base_path}/quarantine/event_lines", _STORED_REJECTS_SCHEMA, "dt"
        )
        self.rejected_children = PublishedTable(
            spark,
            f"{base_path}/quarantine/child_files",
            json_files.REJECTED_FILES_SCHEMA,
        )
        self.rejected_honorees = PublishedTable(
            spark,
            f"{base_path}/quarantine/honoree_files",
            json_files.REJECTED_FILES_SCHEMA,
        )

    def take_in(self, pending: WaitingFiles) -> None:
        """Ingest the pending event, child and honoree files concurrently."""
        run_concurrently(
            self.spark,
            lambda: self.add_events(pending.event_lines),
            lambda: self.upsert_children(pending.child_files),
            lambda: self.add_honorees(pending.honoree_files),
        )

    def add_events(self, lines: DataFrame) -> None:
        """Write each file's events and rejected lines, replacing any existing rows from that file."""
        with cached(json_files.parse_event_lines(lines)) as parsed:
            days = get_partition_values(parsed, "dt")
            is_grouped = is_grouped_by_partition(parsed, "dt")
            file_paths = parsed.select("file_path").distinct()
            events = json_files.select_accepted(parsed).selectExpr(
                "* EXCEPT (line)", "false is_recovered"
            )

            def upsert_by_file(table: Table, df: DataFrame) -> None:
                table.edit_partitions(
                    days,
                    lambda existing: _replace_files(existing, file_paths, df),
                    is_grouped,
                )

            run_concurrently(
                self.spark,
                lambda: upsert_by_file(self.events, events),
                lambda: upsert_by_file(
                    self.rejected_lines, json_files.select_rejected(parsed)
                ),
            )

    def raw_events(self) -> DataFrame:
        """Return the stored events without their lineage columns."""
        return self.events.read().drop(*LINE_KEY, "is_recovered")

    def replay_quarantine(self) -> None:
        """Move recoverable double-encoded lines from quarantine to the raw events table.

        Lines are upserted by file path and line number before being removed from quarantine, so a
        repeated or interrupted replay neither loses nor duplicates them.
        """
        self.rejected_lines.finish_edits()
        parsed = json_files.parse_double_encoded_lines(
            self.rejected_lines.read().drop("reason")
        )
        with short_lived_scratch(self.spark):
            recovered = json_files.select_accepted(parsed).selectExpr(
                "* EXCEPT (line)", "true is_recovered"
            )
            events = materialize(recovered, "recovered")
            days = get_partition_values(events, "dt")
            self.events.edit_partitions(
                days, lambda existing: upsert_by_key(existing, events, LINE_KEY)
            )
            self.rejected_lines.edit_partitions(
                days,
                lambda existing: existing.join(events, list(LINE_KEY), "left_anti"),
            )

    def replay_outcomes(self) -> DataFrame:
        """Return the recovered and still-quarantined lines, each with its replay ``outcome``."""
        recovered = self.events.read().filter("is_recovered")
        recovered_outcomes = recovered.selectExpr(
            *LINE_KEY,
            "dt",
            "'recovered' AS outcome",
            "event_type",
            "envelope.event_id",
            "payload.session_id",
            "zeroifnull(array_size(payload.books)) AS book_entries",
        )
        quarantined = self.rejected_lines.read().selectExpr(
            *LINE_KEY, "dt", "'kept' AS outcome"
        )
        return union_all([recovered_outcomes, quarantined])

    def upsert_children(self, files: DataFrame) -> None:
        """Upsert each child's latest registration, replacing all of their existing registry rows."""
        with cached(
            json_files.require_child(json_files.parse_child_files(files))
        ) as parsed:
            latest_first = [desc("written_at"), desc("file_path")]
            latest = first_per_group(
                json_files.select_accepted(parsed), ["child_id"], latest_first
            )
            merged = upsert_by_key(self.children.read(), latest, ["child_id"])
            run_concurrently(
                self.spark,
                lambda: self.children.publish(merged),
                lambda: quarantine_files(self.rejected_children, parsed),
            )

    def add_honorees(self, files: DataFrame) -> None:
        """Deduplicate the approved awards and append those not already in the award history."""
        parsed = json_files.require_child(json_files.parse_honoree_files(files))
        with cached(json_files.require_month(parsed)) as parsed:
            history = self.honorees.read()
            approved = json_files.select_accepted_honorees(parsed).distinct()
            new_awards = approved.join(history.distinct(), history.columns, "left_anti")
            run_concurrently(
                self.spark,
                lambda: self.honorees.publish(history.unionByName(new_awards)),
                lambda: quarantine_files(self.rejected_honorees, parsed),
            )


def quarantine_files(quarantine: PublishedTable, parsed: DataFrame) -> None:
    """Quarantine rejected files with their raw text, and remove entries for files now accepted."""
    file_paths = parsed.select("file_path")
    quarantine.publish(
        _replace_files(
            quarantine.read(), file_paths, json_files.select_rejected(parsed)
        )
    )


def _replace_files(
    existing: DataFrame, file_paths: DataFrame, incoming: DataFrame
) -> DataFrame:
    return join_lookup(existing, file_paths, ["file_path"], "left_anti").unionByName(
        incoming
    )


def seed(table: PublishedTable, df: DataFrame) -> None:
    """Initialize a table with ``df`` if it has never been published."""
    if table.label() is None:
        table.publish(df)


def get_registry_outcomes(registry: PublishedTable, files: DataFrame) -> DataFrame:
    """Return each registry row with its ``outcome`` in the last upsert, whose input was ``files``."""
    incoming = json_files.select_accepted_children(json_files.parse_child_files(files))
    source_flags = incoming.selectExpr("child_id", "true AS is_sent").union(
        registry.read(versions_back=1).selectExpr("child_id", "false")
    )
    outcome_expr = (
        "CASE WHEN every(is_sent) THEN 'inserted' WHEN any(is_sent) THEN 'updated' END"
    )
    outcomes = source_flags.groupBy("child_id").agg(expr(f"{outcome_expr} AS outcome"))
    return join_lookup(registry.read(), outcomes, ["child_id"]).fillna(
        {"outcome": "kept"}
    )


def get_history_outcomes(history: PublishedTable) -> DataFrame:
    """Return the award history, with ``is_new`` flagging rows absent from the previous version."""
    previous = history.read(versions_back=1)
    existing = previous.distinct().withColumn("is_new", lit(False))
    return join_lookup(
        history.read(), existing, previous.columns, nulls_match=True
    ).fillna({"is_new": True})


def files_to_leaderboard(
    history: Relations, pending: WaitingFiles, ingestion: Intake, warehouse: Warehouse
) -> DataFrame:
    """Ingest the pending files, rebuild the star schema and scores, and return the rankings.

    ``history`` supplies the historical events, which are read in place, and the registry and
    awards used to seed the ingestion tables on the first run.
    """
    run_concurrently(
        ingestion.spark,
        lambda: seed(ingestion.children, history.children),
        lambda: seed(ingestion.honorees, history.honorees),
    )
    ingestion.take_in(pending)
    current = history.using(
        events=history.events.unionByName(ingestion.raw_events()),
        children=ingestion.children.read(),
        honorees=ingestion.honorees.read(),
    )
    build = DailyBuild(current, warehouse)
    build.publish(*STAR_TABLES)
    build.build_gold()
    return build.relations.monthly_rankings
