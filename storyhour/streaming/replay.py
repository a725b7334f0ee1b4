"""Backfill a streaming job from a historical table, one date range at a time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storyhour.session import small_splits
from storyhour.sources import paths
from storyhour.sources.scratch import temporary_folder
from storyhour.sources.tables import get_partition_values, write_table
from storyhour.streaming.job import StreamJob, create_stream_reader

BYTES_PER_STATE_PARTITION = 256 * 2**20
# Split even a short history, so that a replay always exercises checkpoint recovery.
MIN_SPANS = 3


def replay(
    job: StreamJob,
    history: DataFrame,
    span_days: int = 61,
    max_batch_bytes: int = 64 * 2**30,
) -> None:
    """Replay historical rows through a new job in order of arrival date, ``dt``.

    Each span of up to ``span_days`` is written to a temporary landing folder, processed in batches
    of up to ``max_batch_bytes`` and deleted, so neither batch size nor temporary storage grows with
    the history. The job stops after each span and resumes from its checkpoint, like a scheduled
    run. If the history is already in a landing folder, start the job on that folder instead.
    """
    spark = job.spark
    spans = _split_into_spans(get_partition_values(history, "dt"), span_days)
    with temporary_folder(spark, "replay") as landing, small_splits(spark):
        for span in spans:
            span_folder = paths.ManagedFolder(spark, landing, "span")
            write_table(
                history.filter(col("dt").between(*span)), f"{span_folder.path}/rows"
            )
            estimated_partitions = (
                paths.size(spark, span_folder.path)
                * len(spans)
                // BYTES_PER_STATE_PARTITION
            )
            partitions = max(
                estimated_partitions, spark.sparkContext.defaultParallelism
            )
            reader = create_stream_reader(spark, max_batch_bytes).schema(history.schema)
            job.start(
                reader.parquet(f"{landing}/*/rows"), partitions=partitions
            ).awaitTermination()
            span_folder.remove()


def _split_into_spans(days: list[str], span_days: int) -> list[tuple[str, str]]:
    """Split sorted days into roughly equal inclusive ranges of at most ``span_days`` days each."""
    num_spans = max(math.ceil(len(days) / span_days), MIN_SPANS)
    boundaries = sorted({len(days) * i // num_spans for i in range(num_spans + 1)})
    return [
        (days[start], days[end - 1]) for start, end in zip(boundaries, boundaries[1:])
    ]
