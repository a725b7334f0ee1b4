"""Predict reader churn: which of a month's active readers will not return the next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, exp, expr, lit

from storyhour.functions.dates import format_partition_date
from storyhour.sources.scratch import materialize

# Reader features, using only data available at the end of the month.
FEATURES = (
    "ln(visit_days)",
    "days_since_visit / 30",
    "log1p(days_last_month)",
    "log1p(days_per_earlier_month)",
    "double(months_known = 0)",
)


def reader_months(sessions: DataFrame) -> DataFrame:
    """Return one row per child and active month, with activity to date and the ``lapsed`` label."""
    visits = sessions.selectExpr("child_id", "date(checked_in_at) AS day").dropna()
    monthly_activity = visits.groupBy(
        "child_id", expr(f"{_month_index_sql('day')} AS month")
    ).agg(
        expr("count(*) AS sessions"),
        expr("bit_count(bit_or(shiftleft(1L, dayofmonth(day)))) AS visit_days"),
        expr("datediff(last_day(max(day)), max(day)) AS days_since_visit"),
    )
    child_window = "PARTITION BY child_id ORDER BY month"
    last_month_window = f"{child_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    last_year_window = f"{child_window} RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING"
    history = monthly_activity.selectExpr(
        "*",
        f"zeroifnull(sum(visit_days) OVER ({last_month_window})) AS days_last_month",
        f"zeroifnull(sum(visit_days) OVER ({last_year_window})) AS days_last_year",
        f"zeroifnull(month - min(month) OVER ({last_year_window})) AS months_known",
        f"NOT lead(month) OVER ({child_window}) <=> month + 1 AS lapsed",
    )
    return history.withColumn(
        "days_per_earlier_month", expr("days_last_year / greatest(months_known, 1)")
    )


def predict_reader_lapse_risk(sessions: DataFrame, month: date) -> DataFrame:
    """Return the predicted ``lapse_risk`` and actual ``lapsed`` label for each reader in ``month``.

    A logistic regression is trained on earlier months, whose outcomes are all known by the end of
    ``month``. Later sessions only affect the ``lapsed`` label.
    """
    readers = materialize(reader_months(sessions), "reader-months")
    target_month = _month_index_sql(f"DATE '{format_partition_date(month)}'")
    risk = _fit(readers.filter(f"month < {target_month}"))
    return readers.filter(f"month = {target_month}").select(
        "child_id", "sessions", "lapsed", F.round(risk, 6).alias("lapse_risk")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the lapse probability as an expression over ``reader_months``."""
    total_count, lapse_count = examples.agg(count("*"), count_if("lapsed")).first()
    if lapse_count in (0, total_count):
        return lit((lapse_count + 1) / (total_count + 2))
    training = examples.select(
        array_to_vector(expr(f"array({', '.join(FEATURES)})")).alias("features"),
        expr("double(lapsed) AS label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = [expr(feature) * weight for feature, weight in zip(FEATURES, weights)]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _month_index_sql(date_sql: str) -> str:
    return f"year({date_sql}) * 12 + month({date_sql})"
