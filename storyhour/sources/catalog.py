"""Spark catalog registration, so that other sessions and tools can find published tables."""

from __future__ import annotations

from storyhour.sources import paths
from storyhour.sources.tables import PublishedTable


def register_table(table: PublishedTable, database: str, name: str) -> None:
    """Register a table's current version as ``database.name``, creating the database if needed.

    The table is external, so replacing it leaves the data files untouched. It is staged under a
    temporary name so that readers never see it without its partitions. Sessions that have already
    read the table see the new version after ``REFRESH TABLE``.
    """
    spark = table.spark
    target, staging = (
        f"{_quote_identifier(database)}.{_quote_identifier(name + suffix)}"
        for suffix in ("", "_draft")
    )
    db_location = paths.qualify_path(spark, table.path).rpartition("/")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(db_location)}"
    )
    for existing in filter(spark.catalog.tableExists, (target, staging)):
        if spark.catalog.getTable(existing).tableType != "EXTERNAL":
            raise ValueError(
                f"{existing} is not an external table, and will not be replaced"
            )
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    location = _quote_literal(paths.qualify_path(spark, table.location()))
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    spark.sql(
        f"CREATE TABLE {staging} ({table.schema}) USING parquet {partition_clause} LOCATION {location}"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(staging)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
