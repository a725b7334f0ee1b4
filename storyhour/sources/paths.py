"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_empty_files(scan: DataFrame) -> list[str]:
    """List the zero-byte files in a scan's file index.

    Filtering runs in the JVM to avoid Py4J round trips for every file.
    """
    jvm = scan.sparkSession._jvm
    commons = jvm.org.apache.commons.collections4
    listing = scan._jdf.queryExecution().analyzed().relation().location().allFiles()
    is_zero = commons.PredicateUtils.transformedPredicate(
        commons.TransformerUtils.stringValueTransformer(),
        commons.PredicateUtils.equalPredicate("0"),
    )
    is_empty = commons.PredicateUtils.transformedPredicate(
        commons.TransformerUtils.invokerTransformer("getLen"), is_zero
    )
    files = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(listing)
    empty_files = commons.CollectionUtils.select(files, is_empty)
    return [file.getPath().toUri().toString() for file in empty_files]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A new, uniquely named directory. This module only deletes directories created this way."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.path = f"{parent.rstrip('/')}/{purpose}-{uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
