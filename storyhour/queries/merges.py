"""Incremental loads: build a table from earlier events, then merge later events into it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from storyhour.operators.metrics import SCORE_KEY
from storyhour.operators.relational import join_lookup, union_all
from storyhour.operators.star import SESSION_COLUMNS
from storyhour.plans import merges
from storyhour.plans.erasure import Records, find_inactive_children
from storyhour.plans.parish_history import ParishHistory
from storyhour.plans.score_refresh import IncrementalScoreStore
from storyhour.queries.season import (
    INACTIVITY_CUTOFF,
    LAST_MONTH,
    PREVIOUS_MONTH,
    arrived_before,
    filter_arrived_since,
    load_relations,
    create_scratch_warehouse,
)
from storyhour.sources.scratch import materialize, create_scratch_folder


def sessions_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    second_load: date = PREVIOUS_MONTH,
    third_load: date = LAST_MONTH,
) -> DataFrame:
    """Return the session table after merging three batches and replaying the second."""
    events = load_relations(spark, data_dir).events
    second_batch = arrived_before(filter_arrived_since(events, second_load), third_load)
    batches = [
        arrived_before(events, second_load),
        second_batch,
        filter_arrived_since(events, third_load),
        second_batch,
    ]
    table = merges.session_table(
        spark, f"{create_scratch_folder(spark, 'merge')}/fact_sessions"
    )
    for batch in batches:
        merges.merge_sessions(table, batch)
    return table.read().selectExpr(*SESSION_COLUMNS)


def books_incremental_merge(
    spark: SparkSession, data_dir: str, second_load: date = LAST_MONTH
) -> DataFrame:
    """Return the book dimension after two loads, with each book's outcome in the second merge."""
    events = load_relations(spark, data_dir).events
    table = merges.book_table(
        spark, f"{create_scratch_folder(spark, 'merge')}/dim_books"
    )
    merges.merge_books(table, arrived_before(events, second_load))
    merges.merge_books(table, filter_arrived_since(events, second_load))
    return merges.get_book_changes(table).drop("earlier_genre")


def session_books_backfill(
    spark: SparkSession,
    data_dir: str,
    built_before: date = LAST_MONTH,
    overlap_days: int = 7,
) -> DataFrame:
    """Backfill the bridge table from ``overlap_days`` before the cutoff onward, and retry once."""
    relations = load_relations(spark, data_dir)
    events = relations.events
    table = merges.bridge_table(
        spark, f"{create_scratch_folder(spark, 'merge')}/fact_session_books"
    )
    table.replace(
        relations.using(events=arrived_before(events, built_before)).fact_session_books
    )
    for _attempt in range(2):
        merges.reload_session_books(
            table, events, built_before - timedelta(days=overlap_days)
        )
    return table.read()


def monthly_scores_refresh(
    spark: SparkSession, data_dir: str, second_load: date = LAST_MONTH
) -> DataFrame:
    """Return the scores after two loads, joined to the scores published by the first load."""
    relations = load_relations(spark, data_dir)
    score_store = IncrementalScoreStore(
        spark, create_scratch_folder(spark, "scores"), relations.children
    )
    score_store.take_in(arrived_before(relations.events, second_load), "first")
    previous_scores = score_store.scores.read().selectExpr(
        *SCORE_KEY, "total_score AS previous_score"
    )
    previous_scores = materialize(previous_scores, "published-scores")
    score_store.take_in(filter_arrived_since(relations.events, second_load), "second")
    return join_lookup(
        score_store.scores.read(), previous_scores, SCORE_KEY, nulls_match=True
    )


def child_parish_history(
    spark: SparkSession, data_dir: str, second_load: date = LAST_MONTH
) -> DataFrame:
    """Return each child's parish history as validity periods after two loads."""
    events = load_relations(spark, data_dir).events
    history = ParishHistory(spark, create_scratch_folder(spark, "history"))
    history.take_in(arrived_before(events, second_load), "first")
    history.take_in(filter_arrived_since(events, second_load), "second")
    return history.periods.read()


def child_erasure(
    spark: SparkSession, data_dir: str, inactive_since: date = INACTIVITY_CUTOFF
) -> DataFrame:
    """Erase inactive children from stored sources and tables, and count rows before and after."""
    records = Records(
        spark, create_scratch_folder(spark, "records"), create_scratch_warehouse(spark)
    )
    records.store(load_relations(spark, data_dir))
    counts_before = materialize(
        records.row_counts().withColumnRenamed("row_count", "earlier"), "counts"
    )
    records.erase(find_inactive_children(records.events.read(), inactive_since))
    return (
        union_all([counts_before, records.row_counts()])
        .groupBy("relation", "partition_value")
        .agg(
            expr("zeroifnull(max(earlier)) AS rows_before"),
            expr("zeroifnull(max(row_count)) AS rows_after"),
        )
    )
