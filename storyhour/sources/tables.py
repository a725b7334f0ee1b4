"""Parquet sinks and the three write patterns that jobs use to update stored tables.

* ``Table`` is overwritten in full or by partition.
* ``LoadLog`` is append-only, with idempotent loads.
* ``PublishedTable`` is swapped atomically, so readers always see a complete version.

A table that was never written reads as empty. Each table expects one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from storyhour.sources import paths

_DAY_OR_MONTH_PATTERN = re.compile(r"\d{4}-\d\d-\d\d( 00:00:00)?")
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")

# Hex-encoded ids make up most of the stored bytes, and Snappy does not compress them.
CODEC = "zstd"
# Shuffle before writing if output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 5_000


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path, compression=CODEC)


def write_partitioned(
    df: DataFrame, path: str, partition_by: str, grouped: bool = False
) -> None:
    """Overwrite a partitioned Parquet table, dropping partitions that are absent from ``df``.

    Set ``grouped`` to skip the shuffle when ``df`` is already clustered by the partition column.
    """
    _overwrite(df, path, partition_by, "static", grouped)


def is_grouped_by_partition(df: DataFrame, partition_by: Column | str) -> bool:
    """Return whether ``df`` is clustered enough by day or month to avoid writing small files.

    This executes the plan for the partition column, so call it on a scan or a cached DataFrame.
    """
    task_values = (
        df.select(partition_by).toDF("value").withColumn("task", spark_partition_id())
    )
    rows_per_file = task_values.groupBy("task", "value").count()
    baseline_files = "count(DISTINCT task) + count(DISTINCT value)"
    max_files = f"greatest(2 * ({baseline_files}), sum(count) DIV {MIN_FILE_ROWS})"
    return rows_per_file.selectExpr(f"count(*) <= {max_files}").first()[0]


def publish_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, without materializing it."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def get_partition_values(df: DataFrame, value: Column | str) -> list[str]:
    """Return the distinct days or months as sorted strings. They are few enough to collect."""
    values = (
        df.select(value).toDF("value").dropna().distinct().selectExpr("string(value)")
    )
    return sorted(row[0] for row in values.collect())


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, optionally partitioned by day or month."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            pattern = self.path
        elif partitions:
            pattern = self._folders(partitions)
        else:
            return _empty_dataframe(self.spark, self.schema)
        return _scan_parquet(self.spark, self.schema, self.path, pattern)

    def partitions(self) -> list[str]:
        """List the days or months that have a partition folder."""
        folders = paths.glob_paths(self.spark, f"{self.path}/{self.partition_by}=*")
        return sorted(unquote(folder.rpartition("=")[2]) for folder in folders)

    def replace(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table."""
        df = _conform_to_schema(df, self.schema)
        if self.partition_by:
            write_partitioned(df, self.path, self.partition_by, grouped)
        else:
            write_table(df, self.path)

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, grouped: bool = False
    ) -> None:
        """Overwrite the given partitions with ``df``, which must not read from this table.

        Target partitions with no rows in ``df`` are truncated, and other partitions are untouched.
        Retry the call to recover from an interruption.
        """
        if not partitions:
            return
        df = self._confined(df, partitions)
        if paths.exists(self.spark, self._folders(partitions)):
            self._empty_unfilled(partitions, df)
        self._write_partitions(df, grouped)

    def edit_partitions(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        grouped: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their current rows.

        The result is staged before the table is modified, because the table holds the only copy
        of the retained rows. An interrupted call is recovered by retrying, so ``transform`` must
        be idempotent. Set ``grouped`` if its output is already clustered by the partition column.
        """
        self.finish_edits()
        if not partitions:
            return
        if not paths.exists(self.spark, self._folders(partitions)):
            self._write_partitions(
                self._confined(transform(self.read([])), partitions), grouped
            )
            return
        folder = paths.ManagedFolder(self.spark, f"{self.path}/_staged", "edit")
        staging_table = Table(self.spark, f"{folder.path}/rows", self.schema)
        staging_table.replace(
            self._confined(transform(self.read(partitions)), partitions)
        )
        staged_df = staging_table.read()
        self._empty_unfilled(partitions, staged_df)
        paths.touch(self.spark, f"{folder.path}/_READY")
        self._apply_edit(folder.path, staged_df)
        folder.remove()

    def finish_edits(self) -> None:
        """Complete any staged edit that was interrupted while overwriting its partitions."""
        for marker in paths.glob_paths(self.spark, f"{self.path}/_staged/*/_READY"):
            folder = marker.rpartition("/")[0]
            self._apply_edit(
                folder, Table(self.spark, f"{folder}/rows", self.schema).read()
            )

    def clear_staged(self) -> None:
        """Complete interrupted edits and truncate their leftover staging tables."""
        self.finish_edits()
        for folder in paths.glob_paths(self.spark, f"{self.path}/_staged/*/rows"):
            write_table(self.read([]), folder)

    def _apply_edit(self, folder: str, staged_df: DataFrame) -> None:
        self._write_partitions(
            staged_df, is_grouped_by_partition(staged_df, self.partition_by)
        )
        paths.rename(self.spark, f"{folder}/_READY", f"{folder}/_APPLIED")

    def _write_partitions(self, df: DataFrame, grouped: bool = False) -> None:
        _overwrite(
            _conform_to_schema(df, self.schema),
            self.path,
            self.partition_by,
            "dynamic",
            grouped,
        )

    def _empty_unfilled(self, partitions: Collection[str], df: DataFrame) -> None:
        """Truncate target partitions with no rows in ``df``, since dynamic overwrite skips them."""
        for value in sorted(
            set(partitions) - set(get_partition_values(df, self.partition_by))
        ):
            folder = f"{self.path}/{self.partition_by}={_partition_folder_name(value)}"
            if paths.exists(self.spark, folder):
                write_table(self.read([]).drop(self.partition_by), folder)

    def _confined(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Add a check that fails on rows outside ``partitions``, to avoid overwriting others."""
        allowed_values = ", ".join(
            f"'{_validate_path_segment(value, _DAY_OR_MONTH_PATTERN)}'"
            for value in partitions
        )
        return df.withColumn(
            self.partition_by,
            expr(
                f"if(string({self.partition_by}) IN ({allowed_values}), {self.partition_by},"
                " raise_error('a row lies outside the partitions being replaced'))"
            ),
        )

    def _folders(self, partitions: Collection[str]) -> str:
        names = ",".join(_partition_folder_name(value) for value in partitions)
        return f"{self.path}/{self.partition_by}={{{names}}}"


@dataclass(frozen=True)
class LoadLog:
    """An append-only Parquet table with one ``load_id`` partition per load.

    Rewriting a load overwrites its entire folder, so retries are idempotent even if they write
    to different partitions than the first attempt.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Read all rows, including the ``load_id`` column."""
        return _scan_parquet(
            self.spark, f"{self.schema}, load_id string", self.path, self.path
        )

    def append(self, df: DataFrame, load_id: str | int, grouped: bool = False) -> None:
        """Append one load, overwriting any earlier attempt with the same ``load_id``."""
        folder = f"{self.path}/load_id={_validate_path_segment(str(load_id), _LABEL_PATTERN)}"
        Table(self.spark, folder, self.schema, self.partition_by).replace(df, grouped)


class _Version(NamedTuple):
    number: int
    label: str
    copy: str


@dataclass(frozen=True)
class PublishedTable:
    """A table that publishes new versions atomically using blue-green copies.

    A new version overwrites the standby copy and goes live when its marker file is created.
    It can therefore be derived from the live version and validated before readers see it.
    The previous version remains in the standby copy until that is cleared.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def read(self, versions_back: int = 0) -> DataFrame:
        """Read the live version, or the previous one with ``versions_back=1``."""
        location = self.location(versions_back)
        if location is None:
            return _empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(location)

    def location(self, versions_back: int = 0) -> str | None:
        """Return the Parquet path of a version, for external tools and catalogs."""
        versions = self._versions()[versions_back:]
        return f"{self.path}/{versions[0].copy}" if versions else None

    def label(self) -> str | None:
        """Return the label of the run or load that published the live version."""
        versions = self._versions()
        return versions[0].label if versions else None

    def publish(
        self, df: DataFrame, label: str | int | None = None, grouped: bool = False
    ) -> None:
        """Publish ``df`` as the live version."""
        self.stage(df, grouped)
        self.go_live(label)

    def stage(self, df: DataFrame, grouped: bool = False) -> Table:
        """Write ``df`` to the standby copy without exposing it to readers, and return that copy."""
        standby = Table(self.spark, self._standby(), self.schema, self.partition_by)
        standby.replace(df, grouped)
        return standby

    def go_live(self, label: str | int | None = None) -> None:
        """Promote the staged copy to the live version."""
        label = _validate_path_segment(
            uuid4().hex if label is None else str(label), _LABEL_PATTERN
        )
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        paths.touch(self.spark, f"{self._standby()}/_PUBLISHED.{next_version}.{label}")

    def clear_standby(self) -> None:
        """Truncate the standby copy to purge rows from earlier versions."""
        if paths.exists(self.spark, standby_path := self._standby()):
            write_table(_empty_dataframe(self.spark, self.schema), standby_path)

    def _standby(self) -> str:
        live_copy = next((version.copy for version in self._versions()), "green")
        return f"{self.path}/{'blue' if live_copy == 'green' else 'green'}"

    def _versions(self) -> list[_Version]:
        """List the published versions, newest first."""
        versions = []
        for marker in paths.glob_paths(
            self.spark, f"{self.path}/{{blue,green}}/_PUBLISHED.*"
        ):
            copy, marker_name = marker.split("/")[-2:]
            _, number, label = marker_name.split(".")
            versions.append(_Version(int(number), label, copy))
        return sorted(versions, reverse=True)


def _overwrite(
    df: DataFrame, path: str, partition_by: str, mode: str, grouped: bool
) -> None:
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    writer = (df if grouped else df.hint("rebalance", partition_by)).write.partitionBy(
        partition_by
    )
    writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
        path, compression=CODEC
    )


def _scan_parquet(
    spark: SparkSession, schema: str, root: str, pattern: str
) -> DataFrame:
    if not paths.exists(spark, pattern):
        return _empty_dataframe(spark, schema)
    # Restore the column order: Spark puts partition columns last regardless of the schema.
    return _conform_to_schema(
        spark.read.schema(schema).option("basePath", root).parquet(pattern), schema
    )


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return df if df.columns == columns else df.selectExpr(*columns)


def _partition_folder_name(value: str) -> str:
    return quote(_validate_path_segment(value, _DAY_OR_MONTH_PATTERN), safe=" ")


def _validate_path_segment(text: str, pattern: re.Pattern[str]) -> str:
    """Return ``text`` for use in a path, raising ``ValueError`` unless it matches ``pattern``."""
    if not pattern.fullmatch(text):
        raise ValueError(f"{text!r} does not match {pattern.pattern}")
    return text
