"""Monthly honoree selection and the supporting evidence for approval review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from storyhour.functions.dates import month_start
from storyhour.operators.anomalies import BRANCH_DAY_KEY
from storyhour.operators.leaderboard import (
    CONTEST_KEY,
    COOLDOWN_MONTHS,
    parse_award_history,
    filter_contestants,
    get_top_eligible,
    with_monthly_eligibility,
)
from storyhour.operators.metrics import CHILD_MONTH_KEY
from storyhour.operators.relational import join_lookup, union_all
from storyhour.operators.scoring import DEFAULT_RULES, ScoringRules
from storyhour.sources.scratch import materialize
from storyhour.sources.tables import get_partition_values

# Weighting schemes that the programme compares. The first is the active scheme.
SCORING_SCHEMES = {
    "current": DEFAULT_RULES,
    "equal": ScoringRules(consistency=25, volume=25, diversity=25, completeness=25),
    "volume": ScoringRules(consistency=20, volume=50, diversity=20, completeness=10),
}


def select_honorees(scores: DataFrame, honorees: DataFrame) -> DataFrame:
    """Propose the top-ranked eligible child in each contest with a non-null parish."""
    return get_top_eligible(scores, honorees).filter("parish IS NOT NULL")


def build_approval_review(
    proposals: DataFrame,
    sessions: DataFrame,
    spikes: DataFrame,
    concentrations: DataFrame,
) -> DataFrame:
    """Return each proposed honoree with counts of their flagged sessions for that month."""
    with_month = sessions.withColumn("score_month", month_start("checked_in_at"))
    honoree_sessions = join_lookup(
        with_month, proposals.select(*CHILD_MONTH_KEY), CHILD_MONTH_KEY, "left_semi"
    )
    spike_flags = spikes.selectExpr(*BRANCH_DAY_KEY, "true AS in_spike").distinct()
    concentration_flags = concentrations.selectExpr(
        *BRANCH_DAY_KEY, "top_child_id AS child_id", "true AS dominates"
    ).distinct()
    flagged = join_lookup(
        join_lookup(honoree_sessions, spike_flags, BRANCH_DAY_KEY),
        concentration_flags,
        [*BRANCH_DAY_KEY, "child_id"],
    )
    session_counts = flagged.groupBy(*CHILD_MONTH_KEY).agg(
        expr("count(*) AS sessions"),
        expr("count_if(is_auto_checkout) AS auto_sessions"),
        expr("count(in_spike) AS spike_sessions"),
        expr("count(dominates) AS concentration_sessions"),
    )
    return (
        join_lookup(
            proposals.select(*CONTEST_KEY, "child_id", "total_score"),
            session_counts,
            CHILD_MONTH_KEY,
        )
        .fillna(0)
        .withColumn("needs_review", expr("spike_sessions + concentration_sessions > 0"))
    )


def rescore_with_weights(
    metrics: DataFrame, schemes: Mapping[str, ScoringRules] = SCORING_SCHEMES
) -> DataFrame:
    """Return each contest's leader per scheme, flagging changes from the first scheme's leader.

    All schemes are evaluated in a single aggregation, without ranking any contest.
    """
    totals = {
        f"total_{index}": rules.total() for index, rules in enumerate(schemes.values())
    }
    leaders = [
        struct(lit(name).alias("scheme"), _top_scorer(score_column).alias("leader"))
        for name, score_column in zip(schemes, totals)
    ]
    rescored = filter_contestants(metrics).withColumns(totals)
    contest_leaders = rescored.groupBy(*CONTEST_KEY).agg(
        array(*leaders).alias("leaders")
    )
    return contest_leaders.selectExpr("*", "inline(leaders)").selectExpr(
        "scheme",
        *CONTEST_KEY,
        "leader.child_id",
        "leader.total_score",
        "NOT leader.child_id <=> leaders[0].leader.child_id AS leader_changed",
    )


def _top_scorer(score_column: str) -> Column:
    """Aggregate to the highest-scoring child, breaking ties by lowest id with nulls last."""
    return expr(
        f"min(struct(-{score_column}, child_id IS NULL, child_id, {score_column} AS total_score))"
    )


def backfill_honorees(
    scores: DataFrame, honorees: DataFrame, months: int = COOLDOWN_MONTHS
) -> DataFrame:
    """Select honorees month by month, with each win starting a new cooldown.

    Each month depends on earlier winners, so this runs one job per batch of independent months.
    Pass scores partitioned by month so that each batch reads only its own partitions.
    """
    candidates = filter_contestants(scores).dropna(subset=["child_id", "parish"])
    awards = parse_award_history(honorees)
    batch_winners: list[DataFrame] = []
    for batch in _batch_independent_months(
        get_partition_values(scores, "score_month"), months
    ):
        recent_awards = [
            winners.selectExpr("child_id", "date(score_month) AS honoree_month")
            for winners in batch_winners[-months:]
        ]
        batch_candidates = candidates.filter(expr("string(score_month)").isin(batch))
        flagged = with_monthly_eligibility(
            batch_candidates, union_all([awards, *recent_awards]), months
        )
        batch_winners.append(materialize(_select_best_eligible(flagged), "winners"))
    return union_all(batch_winners)


def _select_best_eligible(candidates: DataFrame) -> DataFrame:
    sort_key = "struct(-total_score, child_id, total_score)"
    contests = candidates.groupBy(*CONTEST_KEY).agg(
        expr(f"min({sort_key}) FILTER (WHERE repeat_eligible) AS best"),
        expr("count_if(NOT repeat_eligible) AS blocked_candidates"),
    )
    return contests.filter("best IS NOT NULL").selectExpr(
        *CONTEST_KEY, "best.child_id", "best.total_score", "blocked_candidates"
    )


def _batch_independent_months(
    score_months: Sequence[str], cooldown: int
) -> list[list[str]]:
    """Group ascending months into batches that each depend only on earlier batches.

    A gap longer than the cooldown breaks the dependency, so outlier months caused by clock
    resets add no batches.
    """
    batches: list[list[str]] = [[]]
    depth, previous_index = 0, None
    for month in score_months:
        month_index = int(month[:4]) * 12 + int(month[5:7])
        depth = (
            depth + 1
            if previous_index is not None and month_index - previous_index <= cooldown
            else 0
        )
        if depth == len(batches):
            batches.append([])
        batches[depth].append(month)
        previous_index = month_index
    return batches
