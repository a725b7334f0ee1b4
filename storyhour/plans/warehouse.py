"""Published tables: the star schema in the silver layer and scores in the gold layer."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from storyhour.session import run_concurrently
from storyhour.sources import schemas
from storyhour.sources.catalog import register_table
from storyhour.sources.tables import PublishedTable


class TableLayout(NamedTuple):
    """A table's storage layer, schema and partition column."""

    layer: str
    schema: str
    partition_by: str | None = None


TABLE_LAYOUTS = {
    "dim_branches": TableLayout("silver", schemas.BRANCHES),
    "dim_books": TableLayout("silver", schemas.DIM_BOOKS),
    "fact_sessions": TableLayout("silver", schemas.FACT_SESSIONS, "partition_dt"),
    "fact_session_books": TableLayout(
        "silver", schemas.FACT_SESSION_BOOKS, "partition_dt"
    ),
    "monthly_scores": TableLayout("gold", schemas.MONTHLY_SCORES, "score_month"),
    "monthly_rankings": TableLayout("gold", schemas.MONTHLY_RANKINGS, "score_month"),
}
STAR_TABLES = ("fact_sessions", "dim_books", "fact_session_books")


class Databases(NamedTuple):
    """Catalog databases that expose the silver and gold layers to other Spark sessions."""

    silver: str
    gold: str

    def name_of(self, relation: str) -> str:
        """Return the qualified name of a table or global temporary view."""
        if relation in TABLE_LAYOUTS:
            return f"{getattr(self, TABLE_LAYOUTS[relation].layer)}.{relation}"
        return f"global_temp.{self.silver}_{relation}"


@dataclass(frozen=True)
class Warehouse:
    """Silver and gold storage locations for published tables, with optional catalog databases."""

    spark: SparkSession
    silver: str
    gold: str
    databases: Databases | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create a warehouse with both layers under ``folder``."""
        return cls(spark, f"{folder}/silver", f"{folder}/gold")

    def table(self, name: str) -> PublishedTable:
        """Return the named table as defined in ``TABLE_LAYOUTS``."""
        layer, schema, partition_by = TABLE_LAYOUTS[name]
        root = self.gold if layer == "gold" else self.silver
        return PublishedTable(self.spark, f"{root}/{name}", schema, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the live version of a table."""
        return self.table(name).read()

    def publish(
        self, name: str, df: DataFrame, run_id: str | None = None, grouped: bool = False
    ) -> DataFrame:
        """Replace a table with a new version tagged with ``run_id``, and read it back."""
        self.table(name).publish(df, run_id, grouped)
        return self.retire_earlier(name)

    def retire_earlier(self, name: str) -> DataFrame:
        """Update the catalog if configured, clear the previous version, and read the live one."""
        table = self.table(name)
        if self.databases:
            register_table(table, *self.databases.name_of(name).split("."))
        table.clear_standby()
        return table.read()


def publish_layers(
    relations: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_id: str | None = None,
    grouped_tables: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Publish independent tables to their layers concurrently, and read them back.

    ``grouped_tables`` lists the tables whose rows are already grouped by partition column.
    """
    writes = [
        partial(warehouse.publish, name, df, run_id, name in grouped_tables)
        for name, df in relations.items()
    ]
    return dict(zip(relations, run_concurrently(warehouse.spark, *writes)))
