"""Forecast daily session counts for each branch.

The expected daily count is the branch's recent weekly volume times that weekday's share of it.
Both are estimated from historical data with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from storyhour.functions.dates import format_partition_date
from storyhour.sources.scratch import materialize

FLAT_MEAN_DAYS = 28
# Standard closed-form approximation of the median of a Poisson distribution with a given mean.
_POISSON_MEDIAN_SQL = "if(mean < ln(2), 0, floor(mean + 1 / 3 - 0.02 / mean))"


def forecast_branch_sessions(
    sessions: DataFrame,
    cutoff_date: date,
    horizon_days: int = 7,
    weekly_decay: float = 0.85,
    prior_sessions: int = 150,
) -> DataFrame:
    """Forecast the days after ``cutoff_date`` for each branch active in the 28 days up to it.

    Branch weekday shares are smoothed towards the programme-wide shares, with a prior weight of
    ``prior_sessions``. The forecast is the Poisson median for the expected count, which minimizes
    absolute error. The actual count and the unweighted 28-day mean are included for comparison.
    """
    if not 0 < weekly_decay < 1:
        raise ValueError("weekly_decay must lie between 0 and 1")
    cutoff_sql = f"DATE '{format_partition_date(cutoff_date)}'"
    session_ages = sessions.filter("branch_id IS NOT NULL").selectExpr(
        "branch_id", f"datediff({cutoff_sql}, date(checked_in_at)) AS days_ago"
    )
    history = materialize(
        _aggregate_branch_history(session_ages, horizon_days, weekly_decay),
        "branch-history",
    )
    weekday_totals = history.agg(
        array(*[expr(f"sum(by_weekday[{day}])") for day in range(7)])
    )
    forecast_days = (
        history.filter("recent > 0")
        .withColumn("programme", weekday_totals.scalar())
        .selectExpr("*", "posexplode(actual) AS (step, actual_sessions)")
    )
    # Number of weeks since the branch's first session, with the same decay as the session counts.
    weighted_weeks = f"(1 - pow({weekly_decay!r}, greatest(days_open, 7) / 7)) / (1 - {weekly_decay!r})"
    expected_counts = forecast_days.selectExpr(
        "*",
        "pmod(-step - 1, 7) AS weekday",
        f"{_array_sum_sql('by_weekday')} AS volume",
        f"{prior_sessions:d} * programme[weekday] / {_array_sum_sql('programme')} AS prior",
        f"(by_weekday[weekday] + prior) / (volume + {prior_sessions:d}) AS share",
        f"volume / ({weighted_weeks}) * share AS mean",
    )
    return expected_counts.selectExpr(
        "branch_id",
        f"{cutoff_sql} + step + 1 AS forecast_date",
        "actual_sessions",
        f"recent / {FLAT_MEAN_DAYS} AS flat_mean",
        f"double({_POISSON_MEDIAN_SQL}) AS forecast_sessions",
    )


def _aggregate_branch_history(
    session_ages: DataFrame, horizon_days: int, weekly_decay: float
) -> DataFrame:
    """Return one row per branch with weighted session counts by weekday and counts for evaluation.

    Weekdays are numbered backwards from the weekday of the cutoff date.
    """
    # Sum weights as decimals so the forecast does not depend on row order.
    weight = f"CAST(pow({weekly_decay!r}, days_ago DIV 7) AS decimal(8, 6))"
    weekday_counts = [
        expr(f"double(sum(if(days_ago >= 0 AND days_ago % 7 = {day}, {weight}, 0)))")
        for day in range(7)
    ]
    actual_counts = [
        expr(f"count_if(days_ago = {-step})") for step in range(1, horizon_days + 1)
    ]
    return session_ages.groupBy("branch_id").agg(
        array(*weekday_counts).alias("by_weekday"),
        array(*actual_counts).alias("actual"),
        expr(f"count_if(days_ago >= 0 AND days_ago < {FLAT_MEAN_DAYS}) AS recent"),
        # Sessions old enough to have zero weight (e.g. after a clock reset) do not extend days_open.
        expr(f"max(if(days_ago >= 0 AND {weight} > 0, days_ago, 0)) + 1 AS days_open"),
    )


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, part) -> total + part)"
