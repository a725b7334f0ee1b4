"""SCD Type 2 history of each child's parish, which determines where they compete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr

from storyhour.functions.packing import pack_id, unpack_id
from storyhour.operators.relational import join_lookup, with_row_number


def build_parish_history(sessions: DataFrame) -> DataFrame:
    """Return one row per run of a child's consecutive sessions with the same parish.

    A period is valid from its first check-in until the next period's. Adjacent rows are joined on
    row number, so a skewed placeholder id with many sessions is never sorted in a single task.
    """
    non_null = sessions.select(
        "child_id", "parish", "checked_in_at", "session_id"
    ).dropna()
    sort_order = [asc("checked_in_at"), asc("session_id")]
    packed = non_null.withColumn("child_id", pack_id("child_id"))
    numbered = with_row_number(packed, ["child_id"], sort_order, "place")
    lagged = numbered.selectExpr("child_id", "parish", "place + 1 AS place")
    period_starts = numbered.join(lagged, lagged.columns, "left_anti")
    periods = with_row_number(period_starts, ["child_id"], [asc("place")], "version")
    next_periods = periods.selectExpr(
        "child_id",
        "version - 1 AS version",
        "checked_in_at AS valid_to",
        "place AS next_place",
    )
    end_positions = numbered.groupBy("child_id").agg(
        expr("max(place) + 1 AS end_place")
    )
    history = join_lookup(
        periods.join(next_periods, ["child_id", "version"], "left"),
        end_positions,
        ["child_id"],
    )
    return history.withColumn("child_id", unpack_id("child_id")).selectExpr(
        "child_id",
        "int(version) AS version",
        "parish",
        "checked_in_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "coalesce(next_place, end_place) - place AS sessions",
    )
