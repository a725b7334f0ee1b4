"""End-to-end builds, from source data to published tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storyhour.operators.relational import prepend_constant_columns, union_all
from storyhour.plans import intake
from storyhour.plans.daily_build import (
    DailyBuild,
    build_catalog_inventory,
    run_daily_build,
)
from storyhour.plans.validation import run_gated_build
from storyhour.plans.warehouse import Databases
from storyhour.queries.season import (
    AS_OF,
    LAST_MONTH,
    arrived_before,
    load_relations,
    create_scratch_warehouse,
)
from storyhour.session import run_concurrently
from storyhour.sources.inputs import SourceLocations, WaitingFiles
from storyhour.sources.scratch import create_scratch_folder


def daily_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the six tables and seven views, and return their row and partition counts."""
    warehouse = create_scratch_warehouse(spark)
    sources = SourceLocations.in_folder(data_dir)
    return run_daily_build(spark, sources, warehouse.silver, warehouse.gold, as_of)


def daily_build_restart(
    spark: SparkSession, data_dir: str, earlier_run: date = LAST_MONTH
) -> DataFrame:
    """Simulate recovery from an interrupted build, and return the published rankings.

    After one completed run, a second run stops between the silver and gold layers. When restarted
    with the same run ID, it skips the completed silver tables and builds only the rest.
    """
    warehouse = create_scratch_warehouse(spark)
    current = load_relations(spark, data_dir)
    previous = current.using(events=arrived_before(current.events, earlier_run))
    DailyBuild(previous, warehouse, run_id="earlier").run()
    DailyBuild(current, warehouse, run_id="today").build_silver()
    return DailyBuild(current, warehouse, run_id="today").run().monthly_rankings


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    silver_database: str = "storyhour_silver",
    gold_database: str = "storyhour_gold",
    earlier_run: date = LAST_MONTH,
) -> DataFrame:
    """Publish twice under the same names, listing the catalog from a new session each time."""
    databases = Databases(silver_database, gold_database)
    warehouse = replace(create_scratch_warehouse(spark), databases=databases)
    current = load_relations(spark, data_dir)
    previous = current.using(events=arrived_before(current.events, earlier_run))
    inventory_path = create_scratch_folder(spark, "catalog")
    for build_number, relations in enumerate((previous, current), start=1):
        DailyBuild(relations, warehouse).run()
        inventory = prepend_constant_columns(
            build_catalog_inventory(spark.newSession(), databases), build=build_number
        )
        inventory.write.mode("append").parquet(inventory_path)
    return spark.read.parquet(inventory_path)


def gated_build(
    spark: SparkSession, data_dir: str, allowed_pcts: Sequence[int] = (0, 20)
) -> DataFrame:
    """Run an independent gated build per failure threshold, and return each relation's status."""
    builds = [
        partial(
            run_gated_build,
            load_relations(spark, data_dir),
            create_scratch_warehouse(spark),
            pct,
        )
        for pct in allowed_pcts
    ]
    results = run_concurrently(spark, *builds)
    return union_all(
        prepend_constant_columns(df, allowed_pct=pct)
        for pct, df in zip(allowed_pcts, results)
    )


def files_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending files, and rebuild the leaderboard from new and historical data."""
    return intake.files_to_leaderboard(
        load_relations(spark, data_dir),
        WaitingFiles.from_tables(spark, data_dir),
        intake.Intake(spark, create_scratch_folder(spark, "intake")),
        create_scratch_warehouse(spark),
    )
