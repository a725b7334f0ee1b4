"""Streaming jobs that ingest, deduplicate and count raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, expr, isnull, spark_partition_id

from storyhour.operators.relational import first_per_group, join_lookup, union_all
from storyhour.operators.reports import count_raw_events
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.operators.staging import IS_CHECKOUT
from storyhour.session import run_concurrently
from storyhour.sources import json_files, schemas
from storyhour.sources.inputs import Location
from storyhour.sources.tables import LoadLog, PublishedTable, is_grouped_by_partition
from storyhour.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    read_event_stream,
    read_line_stream,
)

DEDUP_BUCKETS = 256
_DEDUP_KEY = ("event_id", "event_type", "session_id")


def run_event_stream(
    job: StreamJob,
    landing: Location,
    trigger_interval: str | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Run a job on a landing folder's event files, every ``trigger_interval`` or until caught up.

    If a JSON source has a quarantine path, a second query writes the rejected lines there. If
    either query fails, the other is stopped.
    """
    spark = job.spark
    if isinstance(job, EventIngest):
        sources = {job: read_line_stream(spark, landing.path, max_batch_bytes)}
    elif landing.format == "json" and landing.quarantine:
        lines = read_line_stream(spark, landing.path, max_batch_bytes)
        parsed = json_files.parse_event_lines(lines)
        quarantine_job = RejectedLines(spark, landing.quarantine)
        sources = {
            quarantine_job: json_files.select_rejected(parsed),
            job: json_files.accepted_events(parsed),
        }
    else:
        sources = {
            job: read_event_stream(spark, landing.path, landing.format, max_batch_bytes)
        }
    active_queries = []
    try:
        active_queries.extend(
            stream.start(source, trigger_interval) for stream, source in sources.items()
        )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


class RejectedLines(StreamJob):
    """Write rejected event lines, including their raw text, to a quarantine table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = LoadLog(
            spark, f"{folder}/lines", json_files.REJECTED_LINES_SCHEMA, "dt"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.append(batch, batch_id)


class EventIngest(StreamJob):
    """Ingest event files into a raw table exactly once, quarantining invalid lines.

    The source has either one row per file (``body``) or one row per line (``line``).
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = LoadLog(spark, f"{folder}/events", schemas.EVENTS, "dt")
        self.quarantine = LoadLog(
            spark, f"{folder}/quarantine", json_files.REJECTED_LINES_SCHEMA, "dt"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        lines = json_files.event_lines(source) if "body" in source.columns else source
        return json_files.parse_event_lines(lines)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.events.append(json_files.accepted_events(batch), batch_id),
            lambda: self.quarantine.append(json_files.select_rejected(batch), batch_id),
        )

    def daily_totals(self) -> DataFrame:
        """Return daily counts of accepted events and rejected lines."""
        accepted = self.events.read().select("dt", "event_type", "envelope.event_id")
        lines = union_all([accepted, self.quarantine.read().select("dt", "reason")])
        return lines.groupBy("dt").agg(
            expr("count_if(reason IS NULL) AS accepted_events"),
            expr(f"count_if({IS_CHECKOUT}) AS checkout_events"),
            expr("count(DISTINCT event_id) AS distinct_event_ids"),
            expr("count(reason) AS rejected_lines"),
        )


class EventDedup(StreamJob):
    """Deduplicate and store events, no matter how late a duplicate arrives.

    Rows without an event id cannot be deduplicated and are stored separately. Only deduplication
    keys are shuffled and held in the state store. Each micro-batch contains the newly seen keys
    unioned with all of its input events.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = LoadLog(spark, f"{folder}/events", schemas.EVENTS, "dt")
        self.unidentified = LoadLog(spark, f"{folder}/unidentified", schemas.EVENTS)

    def transform(self, source: DataFrame) -> DataFrame:
        keyed_events = source.selectExpr("*", "envelope.event_id", "payload.session_id")
        # Streaming deduplication has no map-side combine. A salted first pass prevents skew when
        # many duplicates of one event would otherwise all go to the task that holds its state.
        salt = spark_partition_id() % DEDUP_BUCKETS
        salted_keys = keyed_events.filter("event_id IS NOT NULL").select(
            *_DEDUP_KEY, salt.alias("lane")
        )
        new_keys = salted_keys.dropDuplicates([*_DEDUP_KEY, "lane"]).dropDuplicates(
            [*_DEDUP_KEY]
        )
        return union_all([source, new_keys.drop("lane")])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_keys = batch.filter("event_id IS NOT NULL").select(*_DEDUP_KEY)
        events = batch.filter("event_id IS NULL").drop("event_id", "session_id")
        is_missing_id = isnull("envelope.event_id")
        keyed_events = events.filter(~is_missing_id).select(
            "*", "envelope.event_id", "payload.session_id"
        )
        count_deltas = keyed_events.selectExpr(*_DEDUP_KEY, "1 AS surplus").union(
            new_keys.selectExpr("*", "-1")
        )
        with KeyBloomFilter.of_groups(
            count_deltas, _DEDUP_KEY, "sum(surplus) > 0"
        ).built_once() as duplicate_filter:
            deduplicated = _deduplicate_deliveries(
                new_keys, keyed_events, duplicate_filter
            )
            run_concurrently(
                self.spark,
                lambda: self.events.append(
                    deduplicated, batch_id, is_grouped_by_partition(events, "dt")
                ),
                lambda: self.unidentified.append(
                    events.filter(is_missing_id), batch_id
                ),
            )


def _deduplicate_deliveries(
    new_keys: DataFrame, keyed_events: DataFrame, duplicate_filter: KeyBloomFilter
) -> DataFrame:
    """Return one event per new key, shuffling only the rows that match ``duplicate_filter``."""
    earliest = first_per_group(
        duplicate_filter.caught(keyed_events), _DEDUP_KEY, [asc("dt")]
    )
    new_events = join_lookup(
        earliest,
        duplicate_filter.caught(new_keys),
        _DEDUP_KEY,
        "left_semi",
        nulls_match=True,
    )
    return duplicate_filter.passed(keyed_events).union(
        new_events.hint("rebalance", "dt")
    )


class BronzeHealth(StreamJob):
    """Publish running counts of raw events and missing fields, with one state row per day."""

    output_mode = "complete"
    # Partial aggregation emits one row per task and day, so a few state partitions always suffice.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.report = PublishedTable(
            spark, f"{folder}/bronze_health", schemas.BRONZE_HEALTH_DAILY
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return count_raw_events(source)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.report.publish(batch, batch_id)
