"""Measure a query's shuffle and output volume from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from random import Random
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from storyhour.session import session_settings
from tests.support import make_book, checkout, write_tables

DAYS = ("2024-01-10", "2024-02-10", "2024-03-10", "2024-04-10", "2024-05-10")
SESSION_COUNT = 300
FIELD_BYTES = 8_000


def make_deterministic_uuid(seed: object) -> str:
    """Return a synthetic UUID that is deterministic for a given seed."""
    return str(UUID(bytes=Random(str(seed)).randbytes(16)))


def make_events_with_long_field(field: str) -> list[dict]:
    """Build checkout events with a long synthetic hex string in the given field.

    Includes one session for the child ID "leaver" and two late-arriving corrections.
    """

    def make_event(index: int, **overrides) -> dict:
        text = Random(index).randbytes(FIELD_BYTES // 2).hex()
        long_field = (
            {"books": [make_book("Owl", "Birds", text)]}
            if field == "notes"
            else {field: text}
        )
        defaults = {"child_id": f"c{index % 59}", "books": [make_book("Owl", "Birds")]}
        return checkout(
            f"s{index}",
            DAYS[index % len(DAYS)],
            **{**defaults, **long_field, **overrides},
        )

    corrections = [
        make_event(0, end="11:00", dt=DAYS[3]),
        make_event(1, end="11:00", dt=DAYS[4]),
    ]
    return [
        *map(make_event, range(SESSION_COUNT)),
        make_event(SESSION_COUNT, child_id="leaver"),
        *corrections,
    ]


def measure_shuffle_amplification(
    spark: SparkSession,
    work_dir: Path,
    query: Callable[[SparkSession, str], DataFrame],
    field: str,
) -> float:
    """Return the ratio of a query's shuffle bytes to the total size of the long field."""
    data_dir = write_tables(
        work_dir / "data", {"bronze_checkouts_raw": make_events_with_long_field(field)}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_bytes = measure_shuffled_bytes(
            spark, work_dir / "log", lambda: query(spark, data_dir).collect()
        )
    return shuffled_bytes / (SESSION_COUNT * FIELD_BYTES)


def measure_shuffled_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the shuffle bytes written by an action. `log_dir` must not exist yet."""
    task_metrics = _collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )


def measure_shuffled_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the shuffle records written by an action. `log_dir` must not exist yet."""
    task_metrics = _collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def measure_written_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows written to tables by an action. `log_dir` must not exist yet."""
    task_metrics = _collect_task_metrics(spark, log_dir, action)
    return sum(task["Output Metrics"]["Records Written"] for task in task_metrics)


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty(60_000)
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty(60_000)
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "tasks").open(encoding="utf-8") as log_file:
        task_end_events = [
            json.loads(line) for line in log_file if '"SparkListenerTaskEnd"' in line
        ]
    return [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]
