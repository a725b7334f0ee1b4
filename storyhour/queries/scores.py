"""Monthly scores, leaderboards and honorees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators import anomalies, honorees, leaderboard
from storyhour.operators.metrics import SCORE_KEY
from storyhour.plans.relations import Relations
from storyhour.queries.season import load_relations, create_scratch_warehouse
from storyhour.session import run_concurrently
from storyhour.sources.scratch import materialize


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visit days, sessions, books and genres per child and month."""
    return load_relations(spark, data_dir).monthly_metrics


def monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each child's monthly score out of 100, partitioned by month, and read it back."""
    scores = load_relations(spark, data_dir).monthly_scores
    return create_scratch_warehouse(spark).publish("monthly_scores", scores)


def monthly_scores_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score per child and month, computed from deduplicated sessions and books."""
    return load_relations(spark, data_dir).monthly_scores_deduped


def age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an age bracket to each score row."""
    bracketed = leaderboard.age_brackets(load_relations(spark, data_dir).monthly_scores)
    return bracketed.select(*SCORE_KEY, "total_score", "age_bracket")


def repeat_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the child's award history and repeat eligibility to each competing score row."""
    relations = _load_scored_relations(spark, data_dir)
    return leaderboard.compute_repeat_eligibility(
        relations.monthly_scores, relations.honorees
    )


def monthly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rankings per parish and age bracket, partitioned by month, and read them back."""
    rankings = _load_scored_relations(spark, data_dir).monthly_rankings
    return create_scratch_warehouse(spark).publish("monthly_rankings", rankings)


def monthly_rankings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard with one rank per score row, evaluating the cooldown per month."""
    relations = _load_scored_relations(spark, data_dir)
    return leaderboard.monthly_rankings_per_month(
        relations.monthly_scores, relations.honorees
    )


def honoree_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-ranked eligible child per parish, age bracket and month."""
    relations = _load_scored_relations(spark, data_dir)
    return honorees.select_honorees(relations.monthly_scores, relations.honorees)


def honoree_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill honorees in month order, applying a three-month cooldown after each win."""
    awards = load_relations(spark, data_dir).honorees
    return honorees.backfill_honorees(monthly_scores(spark, data_dir), awards)


def approval_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposed honoree with the anomaly flags affecting their sessions that month."""
    relations = load_relations(spark, data_dir)
    source_sessions = relations.sessions(
        *anomalies.SESSION_FIELDS, "checked_in_at", "is_auto_checkout"
    )
    proposals, sessions = run_concurrently(
        spark,
        lambda: materialize(honoree_selection(spark, data_dir), "proposals"),
        lambda: materialize(source_sessions, "sessions"),
    )
    child_days = anomalies.child_days(sessions)
    branch_days = anomalies.join_branch_labels(
        anomalies.branch_days(child_days), relations.dim_branches
    )
    spikes = anomalies.detect_spikes(anomalies.compute_rolling_baseline(branch_days))
    concentrations = anomalies.detect_concentration(branch_days, child_days)
    return honorees.build_approval_review(proposals, sessions, spikes, concentrations)


def rescore_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest's leader under three weighting schemes, flagging changes in leader."""
    return honorees.rescore_with_weights(
        load_relations(spark, data_dir).monthly_metrics
    )


def _load_scored_relations(spark: SparkSession, data_dir: str) -> Relations:
    return load_relations(spark, data_dir).computing_once("monthly_scores")
