"""Ingest pending JSON files and the branch CSV, and merge them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators.leaderboard import parse_award_history
from storyhour.plans.intake import (
    Intake,
    get_history_outcomes,
    quarantine_files,
    get_registry_outcomes,
    seed,
)
from storyhour.queries.season import load_relations, create_scratch_warehouse
from storyhour.sources import json_files
from storyhour.sources.inputs import WaitingFiles, read_branches, write_branches_csv
from storyhour.sources.scratch import create_scratch_folder


def read_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw events from pending JSON Lines files, quarantining rejected lines."""
    ingestion = _create_scratch_ingestion(spark)
    ingestion.add_events(WaitingFiles.from_tables(spark, data_dir).event_lines)
    return ingestion.raw_events()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined event lines, retry once, and report whether each line was recovered."""
    ingestion = _create_scratch_ingestion(spark)
    ingestion.add_events(WaitingFiles.from_tables(spark, data_dir).event_lines)
    for _attempt in range(2):
        ingestion.replay_quarantine()
    return ingestion.replay_outcomes()


def read_child_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from pending registration files, quarantining rejected files."""
    parsed = json_files.parse_child_files(
        WaitingFiles.from_tables(spark, data_dir).child_files
    )
    quarantine_files(_create_scratch_ingestion(spark).rejected_children, parsed)
    return json_files.select_accepted_children(parsed)


def read_honoree_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read awards and their dates from pending approval files, quarantining rejected files."""
    parsed = json_files.parse_honoree_files(
        WaitingFiles.from_tables(spark, data_dir).honoree_files
    )
    quarantine_files(_create_scratch_ingestion(spark).rejected_honorees, parsed)
    return parse_award_history(json_files.select_accepted_honorees(parsed))


def load_branch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the branch list to CSV, and load that CSV into the branch dimension."""
    path = f"{create_scratch_folder(spark, 'branches')}/csv"
    write_branches_csv(load_relations(spark, data_dir).dim_branches, path)
    return create_scratch_warehouse(spark).publish(
        "dim_branches", read_branches(spark, path)
    )


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending registrations, and return the registry with each row's merge outcome."""
    ingestion = _create_scratch_ingestion(spark)
    child_files = WaitingFiles.from_tables(spark, data_dir).child_files
    seed(ingestion.children, load_relations(spark, data_dir).children)
    ingestion.upsert_children(child_files)
    return get_registry_outcomes(ingestion.children, child_files)


def honoree_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending approvals, and return the award history with new awards flagged."""
    ingestion = _create_scratch_ingestion(spark)
    seed(ingestion.honorees, load_relations(spark, data_dir).honorees)
    ingestion.add_honorees(WaitingFiles.from_tables(spark, data_dir).honoree_files)
    return get_history_outcomes(ingestion.honorees)


def _create_scratch_ingestion(spark: SparkSession) -> Intake:
    return Intake(spark, create_scratch_folder(spark, "intake"))
