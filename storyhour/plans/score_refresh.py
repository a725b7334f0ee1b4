"""Incrementally refresh monthly scores, recomputing only those affected by each load of events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from storyhour.functions.dates import month_start
from storyhour.operators import scoring, star
from storyhour.operators.metrics import CHILD_MONTH_KEY, SCORE_KEY, monthly_metrics
from storyhour.operators.relational import join_lookup, upsert_by_key
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.operators.staging import stage_checkout_events, stage_checkouts
from storyhour.plans import merges
from storyhour.session import cached, run_concurrently
from storyhour.sources import schemas
from storyhour.sources.scratch import materialize, short_lived_scratch
from storyhour.sources.tables import (
    LoadLog,
    Table,
    is_grouped_by_partition,
    get_partition_values,
)

_CHECKOUTS_SCHEMA = """
    session_id string, child_id string, parish string, date_of_birth string,
    checked_in_at timestamp_ntz, score_month timestamp_ntz"""
_ENTRIES_SCHEMA = "session_id string, book_key string"
# Hash collisions are harmless: an extra child-month is rescored, with the same result.
_SESSION_HASH = "xxhash64(session_id) AS session_hash"


class IncrementalScoreStore:
    """Stores scores partitioned by month, along with the history columns needed to recompute them.

    Months are never finalized. A child-month is recomputed after a late or duplicate checkout, new
    book entries for one of its sessions, or a genre change for one of its books. The child registry
    is assumed to be static; rebuild the scores if it changes.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, children: DataFrame
    ) -> None:
        self.spark = spark
        self.children = children
        self.scores = Table(
            spark, f"{base_path}/scores", schemas.MONTHLY_SCORES, "score_month"
        )
        self.checkouts = LoadLog(
            spark, f"{base_path}/checkouts", _CHECKOUTS_SCHEMA, "score_month"
        )
        self.entries = LoadLog(spark, f"{base_path}/book_entries", _ENTRIES_SCHEMA)
        self.books = merges.book_table(spark, f"{base_path}/dim_books")

    def take_in(
        self,
        events: DataFrame,
        load_id: str | int,
        on_refresh: Callable[[list[str]], None] | None = None,
    ) -> list[str]:
        """Ingest a load of raw events and return the month partitions written.

        Idempotent for a given ``load_id``. Retry a failed call before processing the next load.
        ``on_refresh`` is called with all months affected by the load, including on retries, so it
        can refresh downstream tables.
        """
        self._record(events, load_id)
        self.scores.finish_edits()
        if self.scores.partitions():
            affected_months, written_months = self._restate(load_id)
        else:
            scores = self._score(self.checkouts.read(), self.entries.read())
            # There are few monthly partitions, so every task can afford to write a file to each.
            self.scores.replace(scores, grouped=True)
            affected_months = written_months = self.scores.partitions()
        if on_refresh:
            on_refresh(affected_months)
        return written_months

    def _restate(self, load_id: str | int) -> tuple[list[str], list[str]]:
        checkouts = self.checkouts.read()
        entries = self.entries.read()
        # Each step filters the history using a small cached set of keys from the previous step.
        with (
            cached(self._reclassified_books()) as books,
            cached(_find_affected_sessions(entries, books, load_id)) as sessions,
            cached(_find_affected_months(checkouts, sessions, load_id)) as child_months,
            cached(read_checkouts_for_months(checkouts, child_months)) as affected,
            short_lived_scratch(self.spark),
        ):
            rescored = materialize(
                self._score(affected, _prefilter_entries(entries, affected)), "scores"
            )
            affected_months = get_partition_values(child_months, "score_month")
            return affected_months, self._store_changes(rescored, affected_months)

    def _record(self, events: DataFrame, load_id: str | int) -> None:
        checkouts = stage_checkouts(events).withColumn(
            "score_month", month_start("checked_in_at")
        )
        entries = star.fact_session_books(stage_checkout_events(events))
        is_grouped = is_grouped_by_partition(checkouts, "score_month")
        run_concurrently(
            self.spark,
            lambda: self.checkouts.append(checkouts, load_id, is_grouped),
            lambda: self.entries.append(
                entries.filter("session_id IS NOT NULL"), load_id
            ),
            lambda: merges.merge_books(self.books, events, load_id),
        )

    def _reclassified_books(self) -> DataFrame:
        """Return the keys of existing books whose genre changed in the last load."""
        genre_changed = "outcome = 'updated' AND NOT book_genre <=> earlier_genre"
        return (
            merges.get_book_changes(self.books).filter(genre_changed).select("book_key")
        )

    def _score(self, checkouts: DataFrame, entries: DataFrame) -> DataFrame:
        metrics = monthly_metrics(checkouts, self.children, entries, self.books.read())
        return scoring.monthly_scores(metrics)

    def _store_changes(
        self, rescored: DataFrame, affected_months: list[str]
    ) -> list[str]:
        """Upsert scores into the partitions that changed. New events never delete a score row."""
        bloom_filter = KeyBloomFilter.of(rescored, CHILD_MONTH_KEY)
        existing = bloom_filter.caught(self.scores.read(affected_months))
        changed = join_lookup(
            rescored, existing, existing.columns, "left_anti", nulls_match=True
        )
        changed_months = get_partition_values(changed, "score_month")
        updates = rescored.filter(expr("string(score_month)").isin(changed_months))

        def apply_upserts(df: DataFrame) -> DataFrame:
            return bloom_filter.passed(df).union(
                upsert_by_key(bloom_filter.caught(df), updates, SCORE_KEY)
            )

        self.scores.edit_partitions(changed_months, apply_upserts, grouped=True)
        return changed_months


def _find_affected_sessions(
    entries: DataFrame, books: DataFrame, load_id: str | int
) -> DataFrame:
    """Return hashes of sessions that have book entries in the load or reference any of ``books``."""
    affected = entries.filter(col("load_id") == str(load_id))
    if not books.isEmpty():
        affected = affected.union(
            join_lookup(entries, books, ["book_key"], "left_semi")
        )
    return affected.selectExpr(_SESSION_HASH).distinct()


def _find_affected_months(
    checkouts: DataFrame, sessions: DataFrame, load_id: str | int
) -> DataFrame:
    """Return the child-months that have checkouts in the load or contain any of ``sessions``."""
    incoming = checkouts.filter(col("load_id") == str(load_id))
    existing = checkouts.filter(col("load_id") != str(load_id)).selectExpr(
        "*", _SESSION_HASH
    )
    candidates = KeyBloomFilter.of(sessions, ["session_hash"]).caught(existing)
    matched = join_lookup(candidates, sessions, ["session_hash"], "left_semi")
    return (
        incoming.select(*CHILD_MONTH_KEY)
        .union(matched.select(*CHILD_MONTH_KEY))
        .distinct()
    )


def read_checkouts_for_months(
    checkouts: DataFrame, child_months: DataFrame
) -> DataFrame:
    """Read the checkouts for the given child-months, using partition pruning.

    Checkouts are not shuffled. Bloom filter false positives may add a few complete child-months.
    """
    months = get_partition_values(child_months, "score_month")
    partition_rows = checkouts.filter(expr("string(score_month)").isin(months))
    return KeyBloomFilter.of(child_months, CHILD_MONTH_KEY).caught(partition_rows)


def _prefilter_entries(entries: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Bloom-filter book entries to the sessions in ``checkouts``. Scoring ignores false positives."""
    return KeyBloomFilter.of(checkouts, ["session_id"]).caught(entries)
