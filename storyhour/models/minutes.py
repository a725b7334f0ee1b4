"""Impute reading minutes for sessions closed by auto-checkout.

Session durations are roughly log-normal, so the model is additive on the log scale: the global
mean plus age, branch and child effects. Inverting the log transform estimates the median duration,
which minimizes absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, floor, lit

from storyhour.functions.dates import format_partition_date
from storyhour.functions.parsing import read_day
from storyhour.operators.relational import join_lookup
from storyhour.sources.scratch import materialize

SESSION_FIELDS = (
    "session_id",
    "child_id",
    "branch_id",
    "date_of_birth",
    "minutes_read",
    "is_auto_checkout",
    "partition_dt",
)
MAX_MINUTES = 1440
# Shrinkage per factor, in fitting order. Each effect is shrunk towards zero as if its level had
# this many extra sessions with zero effect, which limits overfitting on small samples.
SHRINKAGE = {"age": 20, "branch_id": 40, "child_id": 2}
# Store log values as fixed-point integers so sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def impute_auto_checkout_minutes(sessions: DataFrame, train_cutoff: date) -> DataFrame:
    """Estimate auto-checkout session minutes, training on manual checkouts before ``train_cutoff``.

    Later manual checkouts are also estimated, with the role 'test', for evaluation. ``sessions``
    must be deduplicated and contain ``SESSION_FIELDS``. It is scanned twice.
    """
    is_valid_manual = (
        f"NOT is_auto_checkout AND minutes_read BETWEEN 0 AND {MAX_MINUTES}"
    )
    role_sql = f"""
        CASE WHEN is_auto_checkout THEN 'auto'
             WHEN {is_valid_manual} THEN if(partition_dt < '{format_partition_date(train_cutoff)}', 'train', 'test')
        END"""
    age = floor(datediff("partition_dt", read_day("date_of_birth")) / 365.25)
    dataset = sessions.filter("session_id IS NOT NULL").withColumns(
        {"role": expr(role_sql), "age": age}
    )
    estimates = estimate_minutes(
        dataset.filter("role != 'train'"), dataset.filter("role = 'train'")
    )
    return estimates.select("session_id", "role", "minutes_read", "estimated_minutes")


def estimate_minutes(sessions: DataFrame, train_sessions: DataFrame) -> DataFrame:
    """Add ``estimated_minutes``, fitted on ``train_sessions``. Unseen levels have zero effect."""
    residuals = materialize(
        train_sessions.groupBy(*SHRINKAGE).agg(
            expr("count(*) AS sessions"),
            expr(
                f"sum(bigint(log1p(minutes_read) * {_FIXED_POINT_SCALE})) AS unexplained"
            ),
        ),
        "minute-cells",
    )
    global_mean = residuals.agg(expr("sum(unexplained) DIV sum(sessions)")).first()[0]
    residuals = _update_residuals(
        residuals.withColumn("effect", lit(global_mean).cast("bigint"))
    )
    estimates = sessions.withColumn("logarithm", lit(global_mean).cast("bigint"))
    for factor, shrinkage in SHRINKAGE.items():
        effects = residuals.groupBy(factor).agg(
            expr(f"sum(unexplained) DIV (sum(sessions) + {shrinkage}) AS effect")
        )
        residuals = _update_residuals(join_lookup(residuals, effects, [factor]))
        estimates = join_lookup(estimates, effects, [factor]).selectExpr(
            "* EXCEPT (logarithm, effect)",
            "logarithm + zeroifnull(effect) AS logarithm",
        )
    minutes_sql = f"round(least(greatest(expm1(logarithm / {_FIXED_POINT_SCALE}), 0), {MAX_MINUTES}), 1)"
    return estimates.selectExpr(
        "* EXCEPT (logarithm)",
        f"if(logarithm IS NULL, NULL, {minutes_sql}) AS estimated_minutes",
    )


def _update_residuals(residuals: DataFrame) -> DataFrame:
    """Subtract the fitted per-session ``effect`` from each group's residual sum."""
    new_residual = expr("unexplained - sessions * zeroifnull(effect)")
    return residuals.withColumn("unexplained", new_residual).drop("effect")
