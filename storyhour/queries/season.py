"""Default query dates and helpers for loading relations from a folder of input tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storyhour.functions.dates import format_partition_date
from storyhour.plans.relations import Relations
from storyhour.plans.warehouse import Warehouse
from storyhour.sources.inputs import SourceLocations
from storyhour.sources.scratch import create_scratch_folder

# Timestamp of the evening run on the last day of the reading season.
AS_OF = datetime(2024, 5, 31, 23, 0, 0)
# The season's last two months. Merges load them incrementally, and models hold out the last one.
PREVIOUS_MONTH = date(2024, 4, 1)
LAST_MONTH = date(2024, 5, 1)
# Children with no events received since this date are considered to have left the programme.
INACTIVITY_CUTOFF = date(2024, 3, 1)


def load_relations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> Relations:
    """Return the relations backed by the input tables in ``data_dir``."""
    return Relations(spark, SourceLocations.in_folder(data_dir), as_of)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse for the lifetime of the Spark application."""
    return Warehouse.in_folder(spark, create_scratch_folder(spark, "warehouse"))


def arrived_before(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the raw events that arrived before ``cutoff``."""
    return events.filter(f"dt < '{format_partition_date(cutoff)}'")


def filter_arrived_since(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the raw events that arrived on or after ``cutoff``."""
    return events.filter(f"dt >= '{format_partition_date(cutoff)}'")
