"""Daily operations overview for coordinators, as a SQL query over the published report views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPERATIONS_OVERVIEW_SQL = """
    WITH reported AS (
        SELECT partition_dt, sum(total_sessions) AS sessions
        FROM branch_daily
        GROUP BY partition_dt
    ),
    flagged AS (
        SELECT partition_dt,
               count_if(flag_type = 'SPIKE') AS spikes,
               count_if(flag_type = 'SILENCE') AS silences,
               count_if(flag_type = 'CHILD_CONCENTRATION') AS concentrations
        FROM anomaly_report
        GROUP BY partition_dt
    )
    SELECT partition_dt,
           bronze.raw_events,
           zeroifnull(silver.silver_sessions) AS silver_sessions,
           zeroifnull(silver.events_dropped_in_silver) AS events_dropped_in_silver,
           zeroifnull(reported.sessions) AS reported_sessions,
           zeroifnull(flagged.spikes) AS spike_flags,
           zeroifnull(flagged.silences) AS silence_flags,
           zeroifnull(flagged.concentrations) AS concentration_flags
    FROM bronze_health_daily AS bronze
    LEFT JOIN silver_health_daily AS silver USING (partition_dt)
    LEFT JOIN reported USING (partition_dt)
    LEFT JOIN flagged USING (partition_dt)
"""


def operations_overview(spark: SparkSession) -> DataFrame:
    """Return daily event, session and anomaly counts from the four report views in ``spark``."""
    return spark.sql(OPERATIONS_OVERVIEW_SQL)
