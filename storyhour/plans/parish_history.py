"""Incrementally update parish history, recomputing only the children affected by each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators.histories import build_parish_history
from storyhour.operators.relational import join_lookup
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.operators.staging import stage_checkouts
from storyhour.plans.merges import merge_sessions, session_table
from storyhour.sources import schemas
from storyhour.sources.tables import PublishedTable


class ParishHistory:
    """Stores each child's parish ``periods`` and the sessions they are derived from."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.periods = PublishedTable(
            spark, f"{base_path}/periods", schemas.PARISH_PERIODS
        )
        self.sessions = session_table(spark, f"{base_path}/fact_sessions")
        self._touched = PublishedTable(
            spark, f"{base_path}/touched_children", "child_id string"
        )

    def take_in(self, events: DataFrame, load_id: str | int) -> None:
        """Ingest a load of raw events, extending, closing, splitting or removing periods as needed.

        Loads are idempotent and may arrive in any order. Retry a failed call before the next load.
        """
        # A correction can reassign a session, so persist the affected children before the merge.
        if self._touched.label() != str(load_id):
            incoming = stage_checkouts(events).select("session_id", "child_id")
            candidates = KeyBloomFilter.of(incoming, ["session_id"]).caught(
                self.sessions.read()
            )
            existing = join_lookup(candidates, incoming, ["session_id"], "left_semi")
            affected_ids = incoming.select("child_id").union(
                existing.select("child_id")
            )
            self._touched.publish(affected_ids.distinct(), load_id)
        merge_sessions(self.sessions, events)
        children = self._touched.read()
        recomputed = build_parish_history(
            join_lookup(self.sessions.read(), children, ["child_id"], "left_semi")
        )
        unchanged = join_lookup(
            self.periods.read(), children, ["child_id"], "left_anti"
        )
        self.periods.publish(unchanged.unionByName(recomputed), load_id)
