"""Incrementally merge new loads into the star schema without rereading historical raw events.

All merges are idempotent, and loads can arrive in any order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_overlap, col, explode, expr, isnull, lit

from storyhour.functions.dates import format_partition_date
from storyhour.functions.packing import encode_sortable_ids, decode_sortable_ids
from storyhour.operators import star
from storyhour.operators.relational import (
    join_lookup,
    repartition_by_period,
    upsert_by_key,
    union_all,
)
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.operators.staging import stage_checkout_events, stage_checkouts
from storyhour.session import cached
from storyhour.sources import schemas
from storyhour.sources.scratch import materialize, short_lived_scratch
from storyhour.sources.tables import (
    PublishedTable,
    Table,
    is_grouped_by_partition,
    get_partition_values,
)


def session_table(spark: SparkSession, path: str) -> Table:
    """Return a session table partitioned by day, with the columns needed to compare versions."""
    return Table(spark, path, schemas.SESSION_VERSIONS, "partition_dt")


def book_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return a book dimension table."""
    return PublishedTable(spark, path, schemas.DIM_BOOKS)


def bridge_table(spark: SparkSession, path: str) -> Table:
    """Return a session-book bridge table partitioned by day."""
    return Table(spark, path, schemas.FACT_SESSION_BOOKS, "partition_dt")


def merge_sessions(table: Table, events: DataFrame) -> list[str]:
    """Merge a load of raw events into a session table and return the partitions written.

    A higher-precedence version replaces the existing one, even in a different partition. Unchanged
    partitions are skipped, so reprocessing a load writes nothing.
    """
    table.finish_edits()
    checkouts = stage_checkouts(events)
    incoming = star.fact_sessions(checkouts, checkouts.columns, in_place=True)
    if not table.partitions():
        table.replace(incoming, is_grouped_by_partition(events, "dt"))
        return table.partitions()
    with cached(incoming), short_lived_scratch(table.spark):
        upserts = _select_sessions_to_upsert(table, incoming)
        days = get_partition_values(upserts, explode("days_seen"))
        upsert_sessions(table, upserts, days)
    return days


def upsert_sessions(table: Table, sessions: DataFrame, days: list[str]) -> None:
    """Upsert sessions whose existing and incoming rows all fall within the ``days`` partitions.

    ``sessions`` must not read from the target table, and must list both the old and new partition
    dates in ``days_seen``. New partitions have no data to lose, so they are written without
    staging. If interrupted, retry the call to recover.
    """
    partition_col = table.partition_by
    new_days = sorted(set(days) - set(table.partitions()))
    existing_days = sorted(set(days) - set(new_days))
    in_new_partition = col(partition_col).isin(new_days)
    updates = filter_sessions_seen_on(sessions, existing_days)

    def apply_upserts(existing: DataFrame) -> DataFrame:
        bloom_filter = KeyBloomFilter.of(updates, ["session_id"])
        merged = upsert_by_key(bloom_filter.caught(existing), updates, ["session_id"])
        return bloom_filter.passed(existing).union(
            repartition_by_period(merged.filter(~in_new_partition), partition_col)
        )

    def select_inserts(empty_df: DataFrame) -> DataFrame:
        return repartition_by_period(
            sessions.filter(in_new_partition).select(*empty_df.columns), partition_col
        )

    # Remove a moved session from its old partition first, so an interruption cannot duplicate it.
    table.edit_partitions(existing_days, apply_upserts, grouped=True)
    table.edit_partitions(new_days, select_inserts, grouped=True)


def filter_sessions_seen_on(sessions: DataFrame, days: list[str]) -> DataFrame:
    """Return the sessions whose ``days_seen`` overlaps ``days``."""
    return sessions.filter(arrays_overlap("days_seen", lit(days).cast("array<string>")))


def get_stored_versions(existing: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the existing rows for the given sessions without shuffling the whole table."""
    candidates = KeyBloomFilter.of(sessions, ["session_id"]).caught(existing)
    return join_lookup(
        candidates, sessions, ["session_id"], "left_semi", nulls_match=True
    )


def _find_existing_ids(table: Table, incoming: DataFrame) -> DataFrame:
    """Return the ``hash`` and stored partition of incoming IDs found in the table. Scans only IDs."""
    id_hash = "xxhash64(session_id) AS hash"
    candidates = KeyBloomFilter.of(incoming, ["session_id"]).caught(table.read())
    candidate_ids = candidates.selectExpr(id_hash, "partition_dt")
    return candidate_ids.join(incoming.selectExpr(id_hash), "hash", "left_semi")


def _select_sessions_to_upsert(table: Table, incoming: DataFrame) -> DataFrame:
    """Return the incoming sessions that are new or take precedence over the existing version.

    Results derived from the table are materialized, since writing to it would invalidate a cache.
    """
    existing_ids = materialize(_find_existing_ids(table, incoming), "known")
    bloom_filter = KeyBloomFilter(incoming.select("session_id"), existing_ids)
    partition_rows = table.read(get_partition_values(existing_ids, "partition_dt"))
    existing, candidates = (
        encode_sortable_ids(bloom_filter.caught(df))
        for df in (partition_rows, incoming)
    )
    precedence = star.version_precedence_key().alias("rival_strength")
    existing_versions = existing.select(
        "session_id", precedence, expr("partition_dt AS rival_day")
    )
    should_upsert = isnull("rival_day") | (
        star.version_precedence_key() > col("rival_strength")
    )
    accepted = join_lookup(
        candidates, existing_versions, ["session_id"], nulls_match=True
    ).filter(should_upsert)
    corrections = materialize(
        decode_sortable_ids(accepted.drop("rival_strength")), "corrections"
    )
    upserts = union_all([bloom_filter.passed(incoming), corrections])
    return upserts.withColumn("days_seen", array("partition_dt", "rival_day"))


def merge_books(
    table: PublishedTable, events: DataFrame, load_id: str | int | None = None
) -> None:
    """Merge the books from a load of raw events into a book dimension.

    The merge is skipped if ``load_id`` produced the current version, so ``get_book_changes``
    still reports that load's changes after a retry.
    """
    if load_id is None or table.label() != str(load_id):
        incoming = star.dim_books(stage_checkout_events(events))
        table.publish(
            star.deduplicate_books(table.read().unionByName(incoming)), load_id
        )


def get_book_changes(table: PublishedTable) -> DataFrame:
    """Return every stored book with its ``earlier_genre`` and its ``outcome`` in the last merge."""
    previous = table.read(versions_back=1).toDF(
        "book_key", "earlier_title", "earlier_genre"
    )
    outcome_expr = """
        CASE WHEN earlier_title IS NULL THEN 'inserted'
             WHEN book_title = earlier_title AND book_genre <=> earlier_genre THEN 'kept'
             ELSE 'updated'
        END AS outcome"""
    joined = table.read().join(previous, "book_key", "left")
    return joined.selectExpr("* EXCEPT (earlier_title)", outcome_expr)


def reload_session_books(
    table: Table, events: DataFrame, start_date: date, end_date: date = date.max
) -> None:
    """Rebuild the bridge table's partitions in an inclusive date range from the raw events.

    Partitions in the range with no books are emptied. Partitions outside it are unchanged.
    """
    start = format_partition_date(start_date)
    end = format_partition_date(end_date)
    events_in_range = events.filter(col("dt").between(start, end))
    existing_days = [day for day in table.partitions() if start <= day <= end]
    days = {*existing_days, *get_partition_values(events_in_range, "dt")}
    table.replace_partitions(
        days, star.fact_session_books(stage_checkout_events(events_in_range))
    )
