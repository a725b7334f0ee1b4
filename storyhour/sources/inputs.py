"""The four sources of the daily build: raw events, registry, award history and branch list."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from storyhour.session import small_splits
from storyhour.sources import json_files, schemas
from storyhour.sources.tables import is_grouped_by_partition, write_table

# Use RFC 4180 quoting and preserve whitespace so that branch names round-trip unchanged.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Location(NamedTuple):
    """The path and Spark file format of a source.

    Malformed JSON fails the job unless ``quarantine`` is set to the path of a dedicated table
    for this source's rejected records.
    """

    path: str
    format: str = "parquet"
    quarantine: str | None = None


@dataclass(frozen=True)
class SourceLocations:
    """The locations of the four input sources."""

    events: Location
    children: Location
    honorees: Location
    branches: Location

    @classmethod
    def in_folder(cls, data_dir: str) -> SourceLocations:
        """Return the default Parquet table locations under ``data_dir``."""
        return cls(
            events=Location(f"{data_dir}/bronze_checkouts_raw.parquet"),
            children=Location(f"{data_dir}/children_dim.parquet"),
            honorees=Location(f"{data_dir}/monthly_honorees.parquet"),
            branches=Location(f"{data_dir}/dim_branches.parquet"),
        )


class WaitingFiles(NamedTuple):
    """Event, registration and approval files that have not been loaded yet."""

    event_lines: DataFrame
    child_files: DataFrame
    honoree_files: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> WaitingFiles:
        """Read pending files from Parquet tables with one row per file."""
        reader = spark.read.schema(schemas.RECORD_FILES)
        return cls(
            json_files.event_lines(read_event_file_table(spark, data_dir)),
            reader.parquet(f"{data_dir}/child_files.parquet"),
            reader.parquet(f"{data_dir}/honoree_files.parquet"),
        )

    @classmethod
    def from_folders(
        cls, spark: SparkSession, events_dir: str, children_dir: str, honorees_dir: str
    ) -> WaitingFiles:
        """Read pending files from three directory trees."""
        raw_files = spark.read.schema("value string, dt string").text(
            events_dir, wholetext=True
        )
        files = raw_files.selectExpr("_metadata.file_path", "dt", "value AS body")
        return cls(
            json_files.event_lines(files),
            json_files.read_record_folder(spark, children_dir),
            json_files.read_record_folder(spark, honorees_dir),
        )


def read_event_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of pending event files in ``data_dir``, one row per file."""
    return spark.read.schema(schemas.EVENT_FILES).parquet(
        f"{data_dir}/event_files.parquet"
    )


def read_events(
    spark: SparkSession, path: str, format: str = "json", quarantine: str | None = None
) -> DataFrame:
    """Read raw events. Arrival date ``dt`` is a column or, for JSON Lines, a ``dt=`` partition."""
    if format == "json":
        parsed = json_files.parse_event_lines(
            json_files.read_event_folder(spark.read, path)
        )
        return json_files.accepted_events(_quarantine_or_fail(parsed, quarantine))
    return spark.read.schema(schemas.EVENTS).format(format).load(path)


def write_events_json(events: DataFrame, path: str) -> None:
    """Export stored events to a new directory as gzipped JSON Lines readable by ``read_events``.

    Gzip has a 32 KB compression window, so events are sorted to keep shared IDs adjacent.
    Otherwise the compressed size per event would grow with daily volume.
    """
    with small_splits(events.sparkSession):
        by_day = (
            events
            if is_grouped_by_partition(events, "dt")
            else events.hint("rebalance", "dt")
        )
        sorted_events = by_day.sortWithinPartitions(
            "dt", "payload.branch_id", "payload.session_id"
        )
        sorted_events.write.partitionBy("dt").json(path, compression="gzip")


def read_children(
    spark: SparkSession, path: str, format: str = "json", quarantine: str | None = None
) -> DataFrame:
    """Read the child registry from one JSON file per child or from a table."""
    if format == "json":
        parsed = json_files.parse_child_files(
            json_files.read_record_folder(spark, path)
        )
        return json_files.select_accepted_children(
            _quarantine_or_fail(parsed, quarantine)
        )
    return spark.read.schema(schemas.CHILDREN).format(format).load(path)


def read_honorees(
    spark: SparkSession, path: str, format: str = "json", quarantine: str | None = None
) -> DataFrame:
    """Read the award history from one JSON file per honoree and month or from a table."""
    if format == "json":
        parsed = json_files.parse_honoree_files(
            json_files.read_record_folder(spark, path)
        )
        return json_files.select_accepted_honorees(
            _quarantine_or_fail(parsed, quarantine)
        )
    return spark.read.schema(schemas.HONOREES).format(format).load(path)


def _quarantine_or_fail(parsed: DataFrame, quarantine: str | None) -> DataFrame:
    """Eagerly overwrite the quarantine with rejected rows or, without one, fail on reading them."""
    if quarantine is None:
        return json_files.fail_on_rejected(parsed)
    write_table(json_files.select_rejected(parsed), quarantine)
    return parsed


def read_branches(spark: SparkSession, path: str, format: str = "csv") -> DataFrame:
    """Read the branch list from CSV with a header or from a table.

    The list is maintained manually, so a mismatched header or field count raises an error
    instead of silently shifting columns. Empty fields are read as null.
    """
    reader = spark.read.schema(schemas.BRANCHES).format(format)
    if format == "csv":
        reader = reader.options(
            **_CSV_DIALECT, multiLine="true", enforceSchema="false", mode="FAILFAST"
        )
    return reader.load(path)


def write_branches_csv(branches: DataFrame, path: str) -> None:
    """Export a branch list to a new directory as CSV that round-trips through ``read_branches``."""
    branches.write.options(**_CSV_DIALECT).csv(path)
