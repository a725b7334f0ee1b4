"""Rank children's monthly reading activity by anomaly score, for review before approval.

Few months are ever reviewed, so the model is unsupervised. For each signal it computes the share of
months in the same age bracket that are at least as extreme. The risk score is the weighted sum of
the negative log tail probabilities, as in Li et al., "ECOD: Unsupervised Outlier Detection Using
Empirical Cumulative Distribution Functions" (2022). A high score warrants reviewing the sessions
but does not prove manipulation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from storyhour.functions.dates import month_start
from storyhour.operators.insights import get_branch_regions
from storyhour.operators.leaderboard import age_brackets
from storyhour.operators.metrics import CHILD_MONTH_KEY
from storyhour.operators.relational import join_lookup, with_row_number
from storyhour.sources.scratch import materialize

SESSION_FIELDS = (
    "session_id",
    "child_id",
    "branch_id",
    "checked_in_at",
    "checked_out_at",
    "minutes_read",
    "is_auto_checkout",
)
SHORT_SESSION_MINUTES = 10
OVERCLAIM_MINUTES = 15
# Weight of each signal in the risk score. Higher signal values are more suspicious.
SIGNAL_WEIGHTS = {
    "busiest_day_sessions": 1.0,
    "repeat_visit_share": 1.0,
    "short_session_share": 1.0,
    "overbooked_day_share": 1.0,
    "books_per_hour": 1.0,
    "overclaimed_share": 0.5,
    "away_share": 0.5,
}


def reading_signals(
    sessions: DataFrame,
    session_books: DataFrame,
    children: DataFrame,
    branches: DataFrame,
) -> DataFrame:
    """Return one row per child and month, with the age bracket and the ``SIGNAL_WEIGHTS`` signals.

    A day is overbooked if its total session duration exceeds the time from the first check-in to
    the last checkout. A session is overclaimed if it reports more minutes than it lasted, and away
    if its branch is outside the child's parish.
    """
    child_attributes = children.groupBy("child_id").agg(
        expr("max(parish) AS home_parish"), expr("max(date_of_birth) AS date_of_birth")
    )
    book_counts = session_books.groupBy("session_id").agg(
        expr("count(DISTINCT book_key) AS books")
    )
    visits = join_lookup(
        sessions.filter("child_id IS NOT NULL"), book_counts, ["session_id"]
    )
    visits = join_lookup(
        join_lookup(visits, get_branch_regions(branches), ["branch_id"]),
        child_attributes,
        ["child_id"],
    )
    visits_with_duration = visits.withColumns(
        {
            "score_month": month_start("checked_in_at"),
            "day": expr("date(checked_in_at)"),
            "seconds": expr("bigint(checked_out_at - checked_in_at)"),
        }
    )
    daily_stats = visits_with_duration.groupBy(
        *CHILD_MONTH_KEY, "date_of_birth", "day"
    ).agg(
        expr("count(*) AS visits"),
        expr("sum(seconds) AS seconds"),
        expr("sum(zeroifnull(books)) AS books"),
        expr(f"count_if(seconds <= {SHORT_SESSION_MINUTES * 60}) AS short"),
        expr(
            "sum(seconds) > bigint(max(checked_out_at) - min(checked_in_at)) AS overbooked"
        ),
        expr(
            f"count_if(minutes_read > seconds / 60 + {OVERCLAIM_MINUTES}) AS overclaimed"
        ),
        expr("count_if(parish != home_parish) AS away"),
    )
    # Smooth each denominator so a single unusual visit does not produce an extreme ratio.
    monthly_signals = daily_stats.groupBy(*CHILD_MONTH_KEY, "date_of_birth").agg(
        expr("sum(visits) AS sessions"),
        expr("max(visits) AS busiest_day_sessions"),
        expr("sum(visits - 1) / (sum(visits) + 2) AS repeat_visit_share"),
        expr("sum(short) / (sum(visits) + 2) AS short_session_share"),
        expr("count_if(overbooked) / (count(*) + 2) AS overbooked_day_share"),
        expr("sum(books) / (sum(seconds) / 3600 + 1) AS books_per_hour"),
        expr("sum(overclaimed) / (sum(visits) + 2) AS overclaimed_share"),
        expr("sum(away) / (sum(visits) + 2) AS away_share"),
    )
    return age_brackets(monthly_signals).select(
        *CHILD_MONTH_KEY, "age_bracket", "sessions", *SIGNAL_WEIGHTS
    )


def score_manipulation_risk(signals: DataFrame) -> DataFrame:
    """Add ``risk_score``, its top contributor ``main_signal`` and the monthly ``risk_rank``."""
    signals = materialize(signals, "reading-signals")
    # Bucket values into log-scale bins about 2% wide to bound the size of each distribution.
    stack_args = ", ".join(
        f"'{name}', {weight!r}D, int(50 * log1p({name}))"
        for name, weight in SIGNAL_WEIGHTS.items()
    )
    unpivot_sql = (
        f"stack({len(SIGNAL_WEIGHTS)}, {stack_args}) AS (signal, weight, step)"
    )
    binned_signals = signals.selectExpr(*CHILD_MONTH_KEY, "age_bracket", unpivot_sql)
    bin_key = ["age_bracket", "signal", "step"]
    peer_window = "PARTITION BY age_bracket, signal"
    inverse_tail_prob = f"sum(count) OVER ({peer_window}) / sum(count) OVER ({peer_window} ORDER BY step DESC)"
    bin_scores = (
        binned_signals.groupBy(*bin_key)
        .count()
        .selectExpr(*bin_key, f"ln({inverse_tail_prob}) AS surprise")
    )
    risk_scores = (
        join_lookup(binned_signals, bin_scores, bin_key, nulls_match=True)
        .withColumn("points", expr("bigint(round(100 * weight * surprise))"))
        .groupBy(*CHILD_MONTH_KEY)
        .agg(
            expr("sum(points) / 100 AS risk_score"),
            expr(
                "max(if(points > 0, struct(points, signal), NULL)).signal AS main_signal"
            ),
        )
    )
    order_by = [desc("risk_score"), asc("child_id")]
    return with_row_number(
        signals.join(risk_scores, list(CHILD_MONTH_KEY)),
        ["score_month"],
        order_by,
        "risk_rank",
    )
