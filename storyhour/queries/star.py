"""Queries for the staging tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators import star
from storyhour.plans.warehouse import STAR_TABLES, publish_layers
from storyhour.queries.season import load_relations, create_scratch_warehouse


def stage_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened, typed checkouts with parseable, correctly ordered timestamps."""
    return load_relations(spark, data_dir).stage_checkouts


def stage_checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened checkouts with book lists and lexicographically ordered timestamps."""
    return load_relations(spark, data_dir).stage_checkout_events


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the latest valid version of each session, partitioned by day."""
    return _publish_to_scratch(spark, data_dir, "fact_sessions")


def dim_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back one row per book, ignoring title case and surrounding whitespace."""
    return _publish_to_scratch(spark, data_dir, "dim_books")


def fact_session_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back one row per titled book in each checkout, partitioned by day."""
    return _publish_to_scratch(spark, data_dir, "fact_session_books")


def session_books_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table deduplicated by session and book."""
    return star.deduplicate_session_books(
        load_relations(spark, data_dir).fact_session_books
    )


def silver_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three star schema tables and join the published sessions to their books."""
    relations = load_relations(spark, data_dir)
    tables = {name: relations[name] for name in STAR_TABLES}
    published = publish_layers(tables, create_scratch_warehouse(spark))
    return star.sessions_with_books(
        published["fact_sessions"],
        published["fact_session_books"],
        published["dim_books"],
    )


def _publish_to_scratch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return create_scratch_warehouse(spark).publish(
        name, load_relations(spark, data_dir)[name]
    )
