"""Tests for the daily build: publishing, replacing a previous run and resuming after failure."""

from __future__ import annotations

import pytest

from storyhour.plans.daily_build import VIEWS, DailyBuild
from storyhour.plans.warehouse import TABLE_LAYOUTS, Databases, Warehouse
from storyhour.queries import builds
from storyhour.queries.season import load_relations
from storyhour.sources import paths
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    make_book,
    checkout,
    list_data_files,
    inject_failure,
    make_relations,
    run_sql,
    values,
)


def test_published_tables_and_views_match_sql_for_full_season(
    spark, tmp_path, sample_dir
):
    warehouse = Warehouse(spark, str(tmp_path / "star"), str(tmp_path / "scores"))
    DailyBuild(load_relations(spark, sample_dir), warehouse).run()
    for name in {*TABLE_LAYOUTS, *VIEWS} - {"dim_branches"}:
        assert_same_rows(spark.table(name), run_sql(sample_dir, name))
    assert "2024-05-31" in list_data_files(warehouse.table("fact_sessions").location())
    assert {table.name for table in (tmp_path / "scores").iterdir()} == {
        "monthly_scores",
        "monthly_rankings",
    }


def test_build_resumes_after_failure_in_gold_layer(spark, tmp_path, monkeypatch):
    warehouse = Warehouse.in_folder(spark, str(tmp_path))
    old_relations = make_relations(
        spark, [checkout("old", "2024-02-01", child_id="a", books=[make_book("A")])]
    )
    new_relations = make_relations(
        spark, [checkout("new", "2024-03-01", child_id="b", books=[make_book("B")])]
    )
    DailyBuild(old_relations, warehouse, "earlier").run()

    # The four silver tables are published. The scores are fully written but get no commit marker.
    inject_failure(monkeypatch, paths, "touch", after_calls=4)
    with pytest.raises(InjectedFailure):
        DailyBuild(new_relations, warehouse, "later").run()
    tables_with_child_id = (
        "fact_sessions",
        "fact_session_books",
        "monthly_scores",
        "monthly_rankings",
    )

    def read_child_ids():
        return [
            values(warehouse.read(name), "child_id") for name in tables_with_child_id
        ]

    assert read_child_ids() == [["b"], ["b"], ["a"], ["a"]]
    committed_files = warehouse.read("fact_sessions").inputFiles()
    DailyBuild(new_relations, warehouse, "later").run()
    assert read_child_ids() == [["b"]] * 4
    assert values(spark.table("dim_books"), "book_title") == ["B"]
    assert warehouse.read("fact_sessions").inputFiles() == committed_files
    for name in tables_with_child_id:
        recursive_reader = spark.read.schema("child_id string").option(
            "recursiveFileLookup", "true"
        )
        assert values(
            recursive_reader.parquet(warehouse.table(name).path), "child_id"
        ) == ["b"]


def test_new_spark_session_sees_each_build_under_same_catalog_names(spark, awkward_dir):
    inventory_df = builds.catalog_publish(
        spark, awkward_dir, "test_silver", "test_gold"
    )
    expected = run_sql(awkward_dir, "build_inventory").drop_columns("partition_count")
    assert_same_rows(
        inventory_df.filter("build = 2").select(*expected.column_names), expected
    )
    rows = {(row.build, row.relation): row for row in inventory_df.collect()}
    assert len(rows) == 26
    assert rows[1, "fact_sessions"].row_count < rows[2, "fact_sessions"].row_count
    for (_, name), row in rows.items():
        expected_metadata = (
            (TABLE_LAYOUTS[name].partition_by, row.row_count)
            if name in TABLE_LAYOUTS
            else (None, None)
        )
        assert (row.partitioned_by, row.stored_rows) == expected_metadata
    rankings_df = spark.newSession().table("test_gold.monthly_rankings")
    assert_same_rows(rankings_df, run_sql(awkward_dir, "monthly_rankings"))
    assert rows[2, "monthly_rankings"].column_names == rankings_df.columns


def test_publish_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql(f"CREATE DATABASE test_taken LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable("test_taken.dim_books")
    databases = Databases("test_taken", "test_taken")
    warehouse = Warehouse(spark, f"{tmp_path}/silver", f"{tmp_path}/gold", databases)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish("dim_books", make_relations(spark).dim_books)
    assert spark.table("test_taken.dim_books").count() == 3
