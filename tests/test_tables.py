"""Tests for stored tables: type preservation, partition overwrites and failure recovery."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from storyhour.session import session_settings
from storyhour.sources import scratch, tables
from storyhour.sources.tables import LoadLog, PublishedTable, Table
from tests.support import InjectedFailure, list_data_files, inject_failure, values

SCHEMA = "n int, day string"
MON = "2024-03-04"
TUE = "2024-03-05"
WED = "2024-03-06"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, "day")
    seeded_table.replace(rows((1, MON), (2, TUE), (3, WED)))
    return seeded_table


def test_replace_drops_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, table, rows
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(rows((4, TUE)))
    assert values(table.read()) == [(4, TUE)]


def test_month_partitions_round_trip_as_timestamp_ntz(spark, tmp_path):
    schema = "month timestamp_ntz, n int"
    table = Table(spark, str(tmp_path / "table"), schema, "month")
    monthly_rows = [(datetime(2024, 3, 1), 1), (datetime(2024, 4, 1), 2)]
    table.replace(spark.createDataFrame(monthly_rows, schema))
    assert table.partitions() == ["2024-03-01 00:00:00", "2024-04-01 00:00:00"]
    table.edit_partitions(table.partitions(), lambda df: df.filter("n = 2"))
    assert values(table.read()) == monthly_rows[1:]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(table, rows):
    files_before = list_data_files(table.path)
    table.replace_partitions([MON, TUE], rows((5, TUE)))
    assert values(table.read()) == [(3, WED), (5, TUE)]
    assert list_data_files(table.path)[WED] == files_before[WED]


def test_row_outside_target_partitions_raises_and_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException, match="outside the partitions"):
        table.replace_partitions([MON], rows((5, WED)))
    with pytest.raises(ValueError):
        table.replace_partitions(["../elsewhere"], rows())
    assert values(table.read(), "n") == [1, 2, 3]


def test_interrupted_partition_swap_recovers_without_data_loss(
    table, rows, monkeypatch
):
    inject_failure(monkeypatch, tables, "_overwrite")
    with pytest.raises(InjectedFailure):
        table.edit_partitions([MON], lambda df: df.union(rows((7, MON))))
    # Simulate the worst case: a crash after the old files are deleted but before they are replaced.
    for file in Path(table.path, f"day={MON}").iterdir():
        file.unlink()
    table.finish_edits()
    assert values(table.read(), "n") == [1, 2, 3, 7]
    table.edit_partitions([MON], lambda df: df.filter("n = 7"))
    table.finish_edits()
    assert values(table.read(), "n") == [2, 3, 7]


def test_load_log_append_is_idempotent_per_load_id(spark, tmp_path, rows):
    log = LoadLog(spark, str(tmp_path / "log"), SCHEMA, "day")
    assert log.read().isEmpty()
    log.append(rows((1, MON)), "007")
    log.append(rows(), 8)
    for day in (TUE, MON):
        log.append(rows((1, day)), 9)
    assert values(log.read()) == [(1, MON, "007"), (1, MON, "9")]


def test_publish_is_atomic(spark, tmp_path, rows):
    table = PublishedTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    assert (table.label(), values(table.read())) == (None, [])
    table.publish(rows((1, MON), (2, TUE)), "first")
    table.publish(table.read().filter("n = 2"), "second")
    assert values(table.read(versions_back=1), "n") == [1, 2]
    with pytest.raises(PySparkException):
        table.publish(
            table.read().withColumn("n", expr("int(raise_error('lost'))")), "third"
        )
    assert (table.label(), values(table.read())) == ("second", [(2, TUE)])
    table.publish(rows((3, WED)), "third")
    assert values(spark.read.parquet(table.location()), "n") == [3]


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
