"""Sketch-based approximations and machine learning predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from storyhour.models import (
    forecast,
    genres,
    lapses,
    manipulation,
    minutes,
    recommendations,
    segments,
)
from storyhour.operators import sketches
from storyhour.queries.season import (
    AS_OF,
    LAST_MONTH,
    PREVIOUS_MONTH,
    arrived_before,
    load_relations,
)
from storyhour.sources.scratch import materialize, create_scratch_folder
from storyhour.sources.tables import Table

WEEK_BEFORE_END = AS_OF.date() - timedelta(days=7)


def approx_unique_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per branch and day, and estimate distinct readers at four rollup levels."""
    sessions = load_relations(spark, data_dir).sessions(
        "partition_dt", "branch_id", "child_id"
    )
    path = f"{create_scratch_folder(spark, 'sketches')}/reader_summaries"
    sketch_table = Table(spark, path, sketches.READER_SKETCH_SCHEMA)
    sketch_table.replace(sketches.reader_summaries(sessions))
    return sketches.approx_unique_readers(sketch_table.read())


def approx_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session length per branch and month."""
    sessions = load_relations(spark, data_dir).sessions(
        "partition_dt", "branch_id", "minutes_read"
    )
    return sketches.approx_minutes_quantiles(sessions)


def approx_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a frequent-items sketch per month, and estimate the most frequently logged books."""
    book_sketches = sketches.book_summaries(
        load_relations(spark, data_dir).fact_session_books
    )
    return sketches.approx_popular_books(materialize(book_sketches, "book-summaries"))


def genre_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a genre for every book, using a model trained on the titles of labelled books."""
    books = load_relations(spark, data_dir).computing_once("dim_books").dim_books
    return genres.impute_genres(books)


def auto_checkout_minutes(
    spark: SparkSession, data_dir: str, learn_before: date = LAST_MONTH
) -> DataFrame:
    """Predict reading minutes for auto-checkout sessions and a holdout set of manual checkouts."""
    sessions = load_relations(spark, data_dir).sessions(*minutes.SESSION_FIELDS)
    return minutes.impute_auto_checkout_minutes(
        materialize(sessions, "sessions"), learn_before
    )


def reader_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each April reader's risk of lapsing in May, and include the actual outcome."""
    sessions = load_relations(spark, data_dir).sessions("child_id", "checked_in_at")
    predictions = lapses.predict_reader_lapse_risk(sessions, PREVIOUS_MONTH)
    return predictions.withColumnRenamed("sessions", "april_sessions")


def branch_session_forecast(
    spark: SparkSession, data_dir: str, last_known: date = WEEK_BEFORE_END
) -> DataFrame:
    """Forecast each active branch's sessions for the next seven days, and include the actuals."""
    sessions = load_relations(spark, data_dir).sessions("branch_id", "checked_in_at")
    return forecast.forecast_branch_sessions(sessions, last_known)


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each child to one of five reading behaviour segments per month."""
    scores = (
        load_relations(spark, data_dir).computing_once("monthly_scores").monthly_scores
    )
    return segments.segment_readers(scores)


def book_recommendations(
    spark: SparkSession, data_dir: str, learn_before: date = LAST_MONTH
) -> DataFrame:
    """Recommend ten unread books per reader, training on events received before the cutoff date."""
    relations = load_relations(spark, data_dir)
    training_data = relations.using(
        events=arrived_before(relations.events, learn_before)
    )
    return recommendations.recommend_books(
        training_data.fact_session_books, training_data.dim_books
    )


def manipulation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank children within each month by how anomalous their sessions are."""
    relations = load_relations(spark, data_dir)
    signals = manipulation.reading_signals(
        relations.sessions(*manipulation.SESSION_FIELDS),
        relations.fact_session_books,
        relations.children,
        relations.dim_branches,
    )
    return manipulation.score_manipulation_risk(signals)
