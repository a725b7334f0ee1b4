"""The daily job that builds the published tables and report views from the four sources."""

from __future__ import annotations

import json
import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from storyhour.operators.relational import union_all
from storyhour.plans.relations import Relations
from storyhour.plans.warehouse import (
    TABLE_LAYOUTS,
    STAR_TABLES,
    Databases,
    Warehouse,
    publish_layers,
)
from storyhour.sources.inputs import SourceLocations
from storyhour.sources.scratch import short_lived_scratch
from storyhour.sources.tables import publish_views

REPORTS = (
    "branch_daily",
    "bronze_health_daily",
    "silver_health_daily",
    "anomaly_report",
)
VIEWS = ("stage_checkouts", "stage_checkout_events", "monthly_metrics", *REPORTS)


class DailyBuild:
    """A single build run, which can be resumed after an interruption at any point.

    Each table is published atomically and tagged with its run id. A build with the same
    ``run_id`` skips the tables tagged with it and builds the rest, so reuse an id only for the same
    inputs. Without an id, everything is rebuilt under a new one, which is logged.
    """

    def __init__(
        self, relations: Relations, warehouse: Warehouse, run_id: str | None = None
    ) -> None:
        self.relations = relations
        self.warehouse = warehouse
        self.run_id = run_id or uuid4().hex
        logging.getLogger(__name__).info(
            "Building as run %s; give this id to resume", self.run_id
        )

    def run(self) -> Relations:
        """Build both layers, register every table and view by name, and return the relations."""
        self.build_silver()
        self.build_gold()
        register_temp_views(self.relations)
        if databases := self.warehouse.databases:
            for name in VIEWS:
                global_view_name = databases.name_of(name).partition(".")[2]
                self.relations[name].createOrReplaceGlobalTempView(global_view_name)
        return self.relations

    def build_silver(self) -> None:
        """Publish the star schema and the branch dimension."""
        self.publish(*STAR_TABLES, "dim_branches")

    def build_gold(self) -> None:
        """Publish the scores, then the rankings computed from the stored scores."""
        self.publish("monthly_scores")
        self.publish("monthly_rankings")

    def publish(self, *names: str) -> None:
        """Publish mutually independent tables. Downstream steps read the published data."""
        completed = [
            name for name in names if self.warehouse.table(name).label() == self.run_id
        ]
        published = {name: self.warehouse.retire_earlier(name) for name in completed}
        # Work on a copy, so that the caller is not left with a relation that reads a deleted table.
        relations = self.relations.using()
        with short_lived_scratch(self.warehouse.spark):
            pending = {
                name: relations.to_store(name)
                for name in names
                if name not in completed
            }
            grouped = [name for name in pending if relations.is_grouped(name)]
            published |= publish_layers(pending, self.warehouse, self.run_id, grouped)
        self.relations = relations.using(**published)


def run_daily_build(
    spark: SparkSession,
    sources: SourceLocations,
    silver: str,
    gold: str,
    as_of: datetime,
    run_id: str | None = None,
    databases: Databases | None = None,
) -> DataFrame:
    """Build and publish all tables and views, and return the ``build_inventory`` result."""
    warehouse = Warehouse(spark, silver, gold, databases)
    DailyBuild(Relations(spark, sources, as_of), warehouse, run_id).run()
    return build_inventory(spark)


def load_published_relations(relations: Relations, warehouse: Warehouse) -> Relations:
    """Return relations backed by previously published tables, without building anything."""
    missing = [
        table.path
        for table in map(warehouse.table, TABLE_LAYOUTS)
        if table.label() is None
    ]
    if missing:
        raise FileNotFoundError(f"nothing has been published at {', '.join(missing)}")
    return relations.using(**{name: warehouse.read(name) for name in TABLE_LAYOUTS})


def register_temp_views(relations: Relations) -> None:
    """Register the six tables and seven views as temp views in this Spark session."""
    publish_views({name: relations[name] for name in (*TABLE_LAYOUTS, *VIEWS)})


def build_inventory(spark: SparkSession) -> DataFrame:
    """Count the rows and partitions of each published table and view, querying it by name."""
    tables = [
        (name, layer, "table", partition_col)
        for name, (layer, _, partition_col) in TABLE_LAYOUTS.items()
    ]
    views = [(name, "silver", "view", None) for name in VIEWS]
    return union_all(
        spark.table(name).agg(
            expr(f"'{name}' AS relation"),
            expr(f"'{layer}' AS layer"),
            expr(f"'{kind}' AS kind"),
            expr("count(*) AS row_count"),
            expr(
                f"{f'count(DISTINCT {partition_col})' if partition_col else 'bigint(NULL)'} AS partition_count"
            ),
        )
        for name, layer, kind, partition_col in tables + views
    )


def build_catalog_inventory(spark: SparkSession, databases: Databases) -> DataFrame:
    """Describe each table and view as resolved through the catalog by name alone.

    ``stored_rows`` counts the rows in all Parquet files under a table's registered location, as an
    external tool would read them.
    """

    def describe_relation(relation: str) -> DataFrame:
        qualified_name = databases.name_of(relation)
        df = spark.table(qualified_name)
        layer = "silver"
        kind = "view"
        partition_col = None
        stored_rows = lit(None)
        if relation in TABLE_LAYOUTS:
            layer = TABLE_LAYOUTS[relation].layer
            kind = "table"
            metadata = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").first()[0]
            )
            [partition_col] = metadata.get("partition_columns", [None])
            reader = spark.read.schema(df.schema).option("recursiveFileLookup", "true")
            parquet_df = reader.parquet(metadata["location"])
            stored_rows = parquet_df.agg(count("*")).scalar()
        return df.agg(expr("count(*) AS row_count")).select(
            lit(relation).alias("relation"),
            lit(layer).alias("layer"),
            lit(kind).alias("kind"),
            lit(df.columns).alias("column_names"),
            "row_count",
            lit(partition_col).cast("string").alias("partitioned_by"),
            stored_rows.cast("bigint").alias("stored_rows"),
        )

    return union_all(map(describe_relation, (*TABLE_LAYOUTS, *VIEWS)))
