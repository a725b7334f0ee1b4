"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from storyhour.sources.paths import ManagedFolder
from storyhour.sources.tables import CODEC

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPED_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar(
    "short-lived scratch folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared scratch storage that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"storyhour-{purpose}")
    folder.remove_at_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a directory in shared scratch storage and delete it when the block exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"storyhour-{purpose}")
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the block."""
    with temporary_folder(spark, "short-lived") as folder:
        token = _SCOPED_SCRATCH_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPED_SCRATCH_FOLDER.reset(token)


class ScratchTable:
    """A DataFrame materialized in shared scratch storage until freed or the application exits."""

    def __init__(self, rows: DataFrame, purpose: str) -> None:
        spark = rows.sparkSession
        parent = _SCOPED_SCRATCH_FOLDER.get() or get_shared_folder(spark)
        self._folder = ManagedFolder(spark, parent, f"storyhour-{purpose}")
        self._folder.remove_at_exit()
        rows.write.parquet(f"{self._folder.path}/rows", compression=CODEC)
        self.rows = spark.read.schema(rows.schema).parquet(f"{self._folder.path}/rows")

    def free(self) -> None:
        """Delete the table. Call this only after all reads have finished."""
        self._folder.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and return a scan of that table.

    This truncates lineage without relying on executor-local storage. Downstream queries also
    benefit from column pruning and from join planning based on the table's actual size.
    """
    return ScratchTable(rows, purpose).rows
