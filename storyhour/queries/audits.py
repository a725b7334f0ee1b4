"""Audits for dropped records, conflicting profiles, duplicates and typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators import audits, overlaps, titles
from storyhour.queries.season import load_relations
from storyhour.sources import schemas
from storyhour.sources.scratch import materialize, create_scratch_folder
from storyhour.sources.tables import Table


def checkout_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw checkouts that produced no session, by day, and return them with reasons."""
    path = f"{create_scratch_folder(spark, 'quarantine')}/checkouts"
    quarantine = Table(
        spark, path, f"{schemas.EVENT_BODY}, reason string, dt string", "dt"
    )
    quarantine.replace(
        audits.checkout_quarantine(load_relations(spark, data_dir).events)
    )
    return quarantine.read().selectExpr(
        "envelope.event_id",
        "payload.session_id",
        "payload.checked_in_at",
        "payload.checked_out_at",
        "dt AS partition_dt",
        "reason",
    )


def staging_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkouts that pass only one of the two staging filters."""
    return audits.find_staging_mismatches(load_relations(spark, data_dir).events)


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with a check-in but no valid checkout."""
    return audits.find_open_sessions(load_relations(spark, data_dir).events)


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children whose parish or birth date differs across their events and the registry."""
    relations = load_relations(spark, data_dir)
    return audits.find_profile_conflicts(relations.stage_checkouts, relations.children)


def score_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and deduplicated scores for errors from redeliveries or split profiles."""
    relations = load_relations(spark, data_dir)
    session_books = relations.fact_session_books.select("session_id", "book_key")
    pruned = relations.using(fact_session_books=session_books)
    materialized = pruned.computing_once("fact_session_books", "dim_books")
    return audits.audit_score_inflation(
        materialized.monthly_scores, materialized.monthly_scores_deduped
    )


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sessions for the same child that overlap in time."""
    sessions = load_relations(spark, data_dir).sessions(
        "session_id", "child_id", "branch_id", "checked_in_at", "checked_out_at"
    )
    return overlaps.find_overlapping_sessions(materialize(sessions, "sessions"))


def title_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books whose titles are transitively linked by single-character edits."""
    return titles.cluster_title_variants(load_relations(spark, data_dir).dim_books)
