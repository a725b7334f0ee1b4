"""Data quality checks. Each ``check_`` function returns violations, so an empty result is a pass.

Checks are also available as objects, so that several can be evaluated in one table scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from storyhour.functions.dates import wall_clock
from storyhour.functions.parsing import read_day
from storyhour.functions.text import is_blank
from storyhour.operators.relational import prepend_constant_columns, union_all
from storyhour.operators.sieve import KeyBloomFilter


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A row-level check. A row passes if ``fails`` is false or null."""

    name: str
    column: str
    fails: Column

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing rows."""
        return df.filter(self.fails)


@dataclass(frozen=True, eq=False)
class GroupCheck:
    """A group-level check. A group fails if more than ``allowed`` rows match ``counted``."""

    name: str
    column: str
    group: Sequence[str]
    counted: Column
    allowed: int

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing groups with their row count in ``n_records``. Nulls group together."""
        group_counts = (
            df.filter(self.counted)
            .groupBy(*self.group)
            .agg(expr("count(*) AS n_records"))
        )
        return group_counts.filter(f"n_records > {self.allowed:d}")

    def suspects(self, df: DataFrame) -> DataFrame:
        """Prefilter rows with a Bloom filter, preserving all violations and shuffling only hashes."""
        if not self.allowed:
            return df
        return KeyBloomFilter.of_repeats(df.filter(self.counted), self.group).caught(df)


Check = RowCheck | GroupCheck


def not_null(column: str) -> RowCheck:
    """Require values to be non-null."""
    return RowCheck("not_null", column, isnull(column))


def between(column: str, low: float, high: float) -> RowCheck:
    """Require values to be within an inclusive range."""
    return RowCheck("between", column, ~col(column).between(low, high))


def non_negative(column: str) -> RowCheck:
    """Require values to be zero or greater."""
    return RowCheck("non_negative", column, col(column) < 0)


def ordered(start: str, end: str) -> RowCheck:
    """Require ``end`` to be at or after ``start``."""
    return RowCheck("ordered", end, col(end) < col(start))


def not_blank(column: str) -> RowCheck:
    """Require strings to contain a non-whitespace character."""
    return RowCheck("not_blank", column, is_blank(column))


def unique(column: str) -> GroupCheck:
    """Require non-null values to be unique."""
    return GroupCheck("unique", column, [column], isnotnull(column), allowed=1)


def unique_combination(columns: Sequence[str]) -> GroupCheck:
    """Require a composite key to be unique. Failures are reported under its last column."""
    return GroupCheck("unique_combination", columns[-1], columns, lit(True), allowed=1)


def accepted_values(column: str, values: Sequence[object]) -> GroupCheck:
    """Require non-null values to be in ``values``."""
    return GroupCheck(
        "accepted_values", column, [column], ~col(column).isin(*values), allowed=0
    )


def single_winner(group_columns: Sequence[str], rank_column: str) -> GroupCheck:
    """Require each group to have at most one row with rank 1."""
    return GroupCheck(
        "single_winner", rank_column, group_columns, col(rank_column) == 1, allowed=1
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return not_null(column).violations(df)


def check_between(
    df: DataFrame, column: str, low: float = 0, high: float = 100
) -> DataFrame:
    """Return rows where ``column`` is outside an inclusive range."""
    return between(column, low, high).violations(df)


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative."""
    return non_negative(column).violations(df)


def check_ordered(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return rows where ``end`` is before ``start``."""
    return ordered(start, end).violations(df)


def check_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is empty or contains only whitespace."""
    return not_blank(column).violations(df)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their counts."""
    return unique(column).violations(df)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys with their counts."""
    return unique_combination(columns).violations(df)


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Return values that are not in the accepted list, with their counts."""
    return accepted_values(column, values).violations(df)


def check_single_winner(
    df: DataFrame, group_columns: Sequence[str], rank_column: str
) -> DataFrame:
    """Return groups with more than one rank 1 row, with the count in ``rank1_count``."""
    return (
        single_winner(group_columns, rank_column)
        .violations(df)
        .withColumnRenamed("n_records", "rank1_count")
    )


def check_references(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Return foreign keys missing from the same column of ``target``, with their counts."""
    key_counts = (
        df.dropna(subset=[column]).groupBy(column).agg(expr("count(*) AS n_records"))
    )
    return key_counts.join(target.select(column).distinct(), column, "left_anti")


def find_failing_rows(
    df: DataFrame, checks: Sequence[tuple[RowCheck, Mapping[str, object]]]
) -> DataFrame:
    """Apply several row checks in one pass, returning each row once per failed check.

    Each check is paired with constant columns, which are prepended to identify the failure.
    """
    failure_tags = [
        when(
            check.fails,
            struct(*[lit(value).alias(name) for name, value in tags.items()]),
        )
        for check, tags in checks
    ]
    return df.select(inline(array_compact(array(*failure_tags))), "*")


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its violation count in ``failures``.

    All row checks share one scan, and each group check scans only its own columns.
    """
    results = [
        prepend_constant_columns(
            check.violations(check.suspects(df)).agg(expr("count(*) AS failures")),
            check_name=check.name,
            column_name=check.column,
        )
        for check in checks
        if isinstance(check, GroupCheck)
    ]
    count_exprs = [
        struct(lit(check.name), lit(check.column), count_if(check.fails))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    if count_exprs:
        row_check_counts = df.agg(array(*count_exprs).alias("counts"))
        results.append(
            row_check_counts.selectExpr(
                "inline(counts) AS (check_name, column_name, failures)"
            )
        )
    return union_all(results)


def check_source_freshness(
    df: DataFrame,
    loaded_at: str,
    as_of: datetime | Sequence[datetime],
    warn_days: int = 1,
    error_days: int = 2,
) -> DataFrame:
    """Return the freshness status of the latest date in ``loaded_at`` for each ``as_of`` time.

    Age is measured from midnight at the start of that date. A source with no dates gets 'error'.
    """
    as_of_times = [as_of] if isinstance(as_of, datetime) else as_of
    load_dates = df.select(col(loaded_at).cast("string").alias("day")).distinct()
    latest_load = load_dates.agg(F.max(read_day("day")).alias("max_loaded_at"))
    age_sql = "as_of - CAST(max_loaded_at AS timestamp_ntz)"
    status_sql = f"""
        CASE WHEN age_hours <= {24 * warn_days:d} THEN 'pass'
             WHEN age_hours <= {24 * error_days:d} THEN 'warn'
             ELSE 'error'
        END"""
    return (
        latest_load.select(
            explode(array(*map(wall_clock, as_of_times))).alias("as_of"),
            "max_loaded_at",
        )
        .withColumn(
            "age_hours", expr(f"double(CAST({age_sql} AS decimal(24, 6))) / 3600")
        )
        .withColumn("status", expr(status_sql))
    )
