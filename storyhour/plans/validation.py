"""Data quality checks for the built relations, and a build that uses them as quality gates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from storyhour.operators import quality
from storyhour.operators.anomalies import FLAG_TYPES
from storyhour.operators.leaderboard import AGE_BRACKETS, CONTEST_KEY
from storyhour.operators.relational import prepend_constant_columns, union_all
from storyhour.plans.relations import Relations
from storyhour.plans.warehouse import TABLE_LAYOUTS, STAR_TABLES, Warehouse
from storyhour.session import run_concurrently
from storyhour.sources.scratch import materialize
from storyhour.sources.tables import PublishedTable

# Relations to validate, in build order. Relations within a stage are independent.
STAGES = (STAR_TABLES, ("monthly_scores", "anomaly_report"), ("monthly_rankings",))
DEPENDS_ON = {
    "monthly_scores": ("dim_books", "fact_session_books"),
    "anomaly_report": ("fact_sessions",),
    "monthly_rankings": ("monthly_scores",),
}
CHECK_RESULTS_SCHEMA = """
    relation string, status string, row_count bigint,
    checks array<struct<check_name: string, column_name: string, failures: bigint, failed: boolean>>
"""


def get_checks(relation: str) -> list[quality.Check]:
    """Return the checks for a relation. There are 34 across the six validated relations."""
    match relation:
        case "fact_sessions":
            return [
                *_not_null_checks("session_id", "child_id", "minutes_read"),
                *_not_null_checks("checked_in_at", "checked_out_at"),
                quality.unique("session_id"),
                quality.non_negative("minutes_read"),
                quality.ordered("checked_in_at", "checked_out_at"),
            ]
        case "dim_books":
            return [
                *_not_null_checks("book_key", "book_title", "book_genre"),
                quality.unique("book_key"),
                quality.not_blank("book_title"),
            ]
        case "fact_session_books":
            return [
                *_not_null_checks("session_id", "book_key"),
                quality.unique_combination(["session_id", "book_key"]),
            ]
        case "anomaly_report":
            return [
                *_not_null_checks("partition_dt", "branch_id", "flag_type", "notes"),
                quality.accepted_values("flag_type", FLAG_TYPES),
            ]
        case "monthly_scores":
            return [
                *_not_null_checks("child_id", "parish", "total_score", "score_month"),
                quality.between("total_score", 0, 100),
            ]
        case "monthly_rankings":
            return [
                *_not_null_checks("child_id", "parish", "age_bracket"),
                *_not_null_checks("parish_rank", "repeat_eligible", "total_score"),
                quality.accepted_values("age_bracket", AGE_BRACKETS),
                quality.single_winner(CONTEST_KEY, "parish_rank"),
            ]
    raise ValueError(f"no checks are defined for {relation!r}")


def _not_null_checks(*columns: str) -> list[quality.Check]:
    return [quality.not_null(column) for column in columns]


def quality_suite(relations: Relations) -> DataFrame:
    """Count failures for every check on every relation, regardless of upstream failures."""
    failure_counts = union_all(
        prepend_constant_columns(
            quality.count_failures(relations[name], get_checks(name)), relation=name
        )
        for stage in STAGES
        for name in stage
    )
    return failure_counts.withColumn("passed", expr("failures = 0"))


class _ValidationResult(NamedTuple):
    """Validation result for one relation, matching ``CHECK_RESULTS_SCHEMA``."""

    relation: str
    status: str
    row_count: int | None = None
    checks: Sequence[tuple[str, str, int, bool]] | None = None


def check_results(warehouse: Warehouse) -> PublishedTable:
    """Return the table of per-check failure counts from the latest gated build."""
    return PublishedTable(
        warehouse.spark, f"{warehouse.silver}/check_results", CHECK_RESULTS_SCHEMA
    )


def run_gated_build(
    relations: Relations, warehouse: Warehouse, allowed_pct: float = 0
) -> DataFrame:
    """Build and validate each stage, skipping relations whose dependencies did not pass.

    A check fails when its failures exceed ``allowed_pct`` percent of the relation's rows. A table
    is published only if it passes. Failed tables remain in their standby copy for debugging, and
    skipped tables are not written. Returns each relation's status.
    """
    results: dict[str, _ValidationResult] = {}
    for stage in STAGES:
        results |= {name: _ValidationResult(name, "skipped") for name in stage}
        runnable = [
            name
            for name in stage
            if all(results[dep].status == "passed" for dep in DEPENDS_ON.get(name, ()))
        ]
        # Build the plans before starting threads, since opening a source may write its quarantine.
        plans = [
            (name, relations.to_store(name), relations.is_grouped(name))
            for name in runnable
        ]
        builds = [
            partial(_build_and_check, *plan, warehouse, allowed_pct) for plan in plans
        ]
        for df, result in run_concurrently(warehouse.spark, *builds):
            results[result.relation] = result
            relations = relations.using(**{result.relation: df})
    results_table = check_results(warehouse)
    results_table.publish(
        warehouse.spark.createDataFrame(list(results.values()), CHECK_RESULTS_SCHEMA)
    )
    failed_count_sql = "bigint(array_size(filter(checks, result -> result.failed)))"
    return results_table.read().selectExpr(
        "* EXCEPT (checks)", f"{failed_count_sql} AS failed_checks"
    )


def _build_and_check(
    name: str, rows: DataFrame, grouped: bool, warehouse: Warehouse, allowed_pct: float
) -> tuple[DataFrame, _ValidationResult]:
    if name in TABLE_LAYOUTS:
        rows = warehouse.table(name).stage(rows, grouped).read()
    else:
        rows = materialize(rows, name)
    # Use an always-failing check to get the row count without a second scan.
    row_count_check = quality.RowCheck("rows", "*", lit(True))
    counts = quality.count_failures(
        rows, [row_count_check, *get_checks(name)]
    ).collect()
    failure_counts = {(check, column): count for check, column, count in counts}
    row_count = failure_counts.pop((row_count_check.name, row_count_check.column))
    checks = [
        (check, column, count, count * 100 > allowed_pct * row_count)
        for (check, column), count in failure_counts.items()
    ]
    status = "failed" if any(failed for *_, failed in checks) else "passed"
    if name in TABLE_LAYOUTS and status == "passed":
        warehouse.table(name).go_live()
        rows = warehouse.retire_earlier(name)
    return rows, _ValidationResult(name, status, row_count, checks)
