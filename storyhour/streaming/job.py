"""Source readers, query startup and checkpointing shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from storyhour.session import cached, session_settings
from storyhour.sources import json_files, schemas

# Per-session or per-event state outgrows the heap, so it is stored on disk in RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_event_stream(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream raw events from the files in a landing folder, using the declared schema.

    A malformed JSON line fails the query. Use ``events.run_event_stream`` to quarantine it
    instead.
    """
    if format == "json":
        parsed = json_files.parse_event_lines(
            read_line_stream(spark, path, max_batch_bytes)
        )
        return json_files.accepted_events(json_files.fail_on_rejected(parsed))
    return (
        create_stream_reader(spark, max_batch_bytes)
        .schema(schemas.EVENTS)
        .format(format)
        .load(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream unparsed lines from the JSON Lines files in ``dt=`` partition folders."""
    return json_files.read_event_folder(
        create_stream_reader(spark, max_batch_bytes), path
    )


def create_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    """Create a file stream reader with an optional limit on micro-batch size."""
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return spark.readStream.options(**options)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint in one folder.

    After a failure, Spark replays the uncommitted micro-batch with the same id, so
    ``write_batch`` must be idempotent, even after a partial write.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``write_batch``."""
        return source

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch, which is already cached."""

    def start(
        self,
        source: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, using ``availableNow`` if no ``trigger_interval`` is given.

        The number of state ``partitions`` cannot change after the first start. It defaults to the
        session's number of shuffle partitions.
        """
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with session_settings(self.spark, {**shuffle_settings, **self.settings}):
            return writer.start()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        # Streaming disables adaptive query execution (AQE), but the writes are ordinary batch jobs
        # that rely on it to split skewed keys and large partitions.
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        with session_settings(batch.sparkSession, aqe_settings), cached(batch):
            self.write_batch(batch, batch_id)
