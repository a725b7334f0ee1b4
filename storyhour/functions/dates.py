"""Date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, substring_index


def month_start(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to midnight on the first day of the month."""
    return expr(f"CAST(trunc(CAST({timestamp_col} AS date), 'month') AS timestamp_ntz)")


def format_month(date_col: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a ``yyyy-MM-dd`` string column."""
    return substring_index(date_col, "-", 2)


def wall_clock(moment: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal, dropping any time zone."""
    return lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_partition_date(day: date, days_earlier: int = 0) -> str:
    """Format ``day`` minus ``days_earlier`` days as a ``yyyy-MM-dd`` partition value."""
    return date.fromordinal(day.toordinal() - days_earlier).isoformat()


def list_partition_dates(start_date: date, end_date: date) -> list[str]:
    """Return the daily partition values from ``start_date`` to ``end_date``, inclusive."""
    num_days = end_date.toordinal() - start_date.toordinal() + 1
    return [
        format_partition_date(start_date + timedelta(days=offset))
        for offset in range(num_days)
    ]
