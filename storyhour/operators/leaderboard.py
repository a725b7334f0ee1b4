"""Age brackets, the cooldown for previous honorees, and monthly rankings.

These functions scan ``scores`` more than once, so pass a materialized table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, expr, lit

from storyhour.functions.parsing import read_day
from storyhour.operators.metrics import CHILD_MONTH_KEY, PROFILE_FIELDS, SCORE_KEY
from storyhour.operators.relational import (
    expand_ranges,
    join_lookup,
    with_row_number,
    top_n_per_group,
    with_columns_evaluated_once,
)
from storyhour.operators.scoring import SCORE_COMPONENTS, COUNT_COLUMNS

AGE_BRACKETS = ("Primary", "Secondary", "Unknown")
COOLDOWN_MONTHS = 3
# Children compete within their parish and age bracket, month by month.
CONTEST_KEY = ("parish", "age_bracket", "score_month")
RANKING_COLUMNS = (
    "child_id",
    *PROFILE_FIELDS,
    "age_bracket",
    *COUNT_COLUMNS,
    *SCORE_COMPONENTS,
    "total_score",
    "parish_rank",
    "repeat_eligible",
    "score_month",
)


def age_brackets(
    scores: DataFrame, min_age: int = 6, max_primary_age: int = 11
) -> DataFrame:
    """Add ``age_bracket`` based on the child's age on the first of the month.

    It is null for a child too young to compete, and 'Unknown' without a parseable birth date.
    """
    bracket_sql = f"""
        CASE WHEN born IS NULL THEN 'Unknown'
             WHEN born <= add_months(date(score_month), -12 * {max_primary_age + 1:d}) THEN 'Secondary'
             WHEN born <= add_months(date(score_month), -12 * {min_age:d}) THEN 'Primary'
        END AS age_bracket"""
    with_birth_date = with_columns_evaluated_once(
        scores, born=read_day("date_of_birth")
    )
    return with_birth_date.selectExpr("* EXCEPT (born)", bracket_sql)


def filter_contestants(scores: DataFrame) -> DataFrame:
    """Filter to children old enough to compete, adding ``age_bracket`` if it is missing."""
    with_brackets = scores if "age_bracket" in scores.columns else age_brackets(scores)
    return with_brackets.filter("age_bracket IS NOT NULL")


def parse_award_history(honorees: DataFrame) -> DataFrame:
    """Return awards with their month parsed as a date, or null if it cannot be parsed."""
    return honorees.select("child_id", read_day("score_month").alias("honoree_month"))


def get_cooldown_months(awards: DataFrame, months: int = COOLDOWN_MONTHS) -> DataFrame:
    """Return the distinct score months in which each child is in an award cooldown.

    An award blocks a month if it is dated from ``months`` months to one month before that
    month's first day. Enumerating those months turns the lookback into an equi-join.
    """
    expanded = awards.selectExpr(
        "*", f"explode(sequence(0, {months:d})) AS step"
    ).withColumn("month", expr("add_months(trunc(honoree_month, 'month'), step)"))
    return (
        expanded.filter(
            "child_id IS NOT NULL AND honoree_month <= add_months(month, -1)"
        )
        .selectExpr("child_id", "CAST(month AS timestamp_ntz) AS score_month")
        .distinct()
    )


def _with_rank_slots(df: DataFrame, awards: DataFrame) -> DataFrame:
    """Add ``places``, the number of published ranks a row occupies: one per award, at least one."""
    award_counts = awards.groupBy("child_id").agg(expr("count(*) AS places"))
    return join_lookup(df, award_counts, ["child_id"]).fillna({"places": 1})


def _with_eligibility(
    df: DataFrame, contestants: DataFrame, cooldowns: DataFrame
) -> DataFrame:
    """Add the published ``repeat_eligible`` flag.

    It is false if any of the child's months in ``contestants`` falls within a cooldown.
    """
    in_cooldown = (
        join_lookup(contestants, cooldowns, CHILD_MONTH_KEY, "left_semi")
        .select("child_id")
        .distinct()
    )
    # Derive ineligible children from the honorees, so the lookup is known to be small before any shuffle.
    past_honorees = cooldowns.selectExpr(
        "child_id", "false AS repeat_eligible"
    ).distinct()
    ineligible = past_honorees.join(in_cooldown, "child_id", "left_semi")
    return join_lookup(df, ineligible, ["child_id"]).fillna({"repeat_eligible": True})


def compute_repeat_eligibility(
    scores: DataFrame, honorees: DataFrame, months: int = COOLDOWN_MONTHS
) -> DataFrame:
    """Return each contestant's score row, repeated per award, with the published eligibility."""
    contestants = filter_contestants(scores)
    awards = parse_award_history(honorees)
    award_counts = awards.groupBy("child_id", "honoree_month").agg(
        expr("count(*) AS repeats")
    )
    flagged = _with_eligibility(
        contestants, contestants, get_cooldown_months(awards, months)
    )
    joined = join_lookup(flagged, award_counts, ["child_id"])
    return expand_ranges(joined, "1", "coalesce(repeats, 1)", "repeat").selectExpr(
        *SCORE_KEY, "age_bracket", "honoree_month", "repeat_eligible"
    )


def monthly_rankings(
    scores: DataFrame, honorees: DataFrame, months: int = COOLDOWN_MONTHS
) -> DataFrame:
    """Build the published leaderboard: ranks without gaps or ties, plus repeat eligibility.

    A child with several awards occupies that many consecutive ranks, and eligibility never affects
    rank. Use ``monthly_rankings_per_month`` to rank every score row once.
    """
    contestants = filter_contestants(scores)
    awards = parse_award_history(honorees)
    flagged = _with_eligibility(
        _with_rank_slots(contestants, awards),
        contestants,
        get_cooldown_months(awards, months),
    )
    rank_slots = expand_ranges(flagged, "1", "places", "place")
    ranked = with_row_number(
        rank_slots, CONTEST_KEY, [*rank_order(), asc("place")], "parish_rank"
    )
    return ranked.selectExpr(*RANKING_COLUMNS)


def monthly_rankings_per_month(
    scores: DataFrame, honorees: DataFrame, months: int = COOLDOWN_MONTHS
) -> DataFrame:
    """Build a leaderboard in which awards add no rows and the cooldown is evaluated per month."""
    ranked = with_row_number(
        filter_contestants(scores), CONTEST_KEY, rank_order(), "parish_rank"
    )
    flagged = with_monthly_eligibility(ranked, parse_award_history(honorees), months)
    return flagged.selectExpr(*RANKING_COLUMNS)


def with_monthly_eligibility(
    df: DataFrame, awards: DataFrame, months: int = COOLDOWN_MONTHS
) -> DataFrame:
    """Add ``repeat_eligible``, which is false if the child is in a cooldown in the row's month."""
    cooldowns = get_cooldown_months(awards, months).withColumn(
        "repeat_eligible", lit(False)
    )
    return join_lookup(df, cooldowns, CHILD_MONTH_KEY).fillna({"repeat_eligible": True})


def build_top_n_leaderboard(
    scores: DataFrame,
    honorees: DataFrame,
    top_n: int = 10,
    months: int = COOLDOWN_MONTHS,
) -> DataFrame:
    """Return the first ``top_n`` ranks of ``monthly_rankings`` without computing a full ranking."""
    return add_eligibility_to_ranks(
        get_top_ranks(scores, honorees, top_n), scores, honorees, months
    )


def get_top_ranks(scores: DataFrame, honorees: DataFrame, top_n: int) -> DataFrame:
    """Return each contest's first ``top_n`` published ranks, using only that month's scores."""
    top_scores = top_n_per_group(
        filter_contestants(scores), CONTEST_KEY, rank_order(), top_n, "position"
    )
    leaders = _with_rank_slots(top_scores, parse_award_history(honorees))
    rank_slots = leaders.selectExpr(
        "*", f"explode(sequence(1L, least(places, {top_n:d}))) AS place"
    )
    ranked = top_n_per_group(rank_slots, CONTEST_KEY, rank_order(), top_n, "position")
    columns = [name for name in RANKING_COLUMNS if name != "repeat_eligible"]
    return ranked.withColumn("parish_rank", expr("bigint(position)")).selectExpr(
        *columns
    )


def add_eligibility_to_ranks(
    ranks: DataFrame,
    scores: DataFrame,
    honorees: DataFrame,
    months: int = COOLDOWN_MONTHS,
) -> DataFrame:
    """Add the published eligibility to ``get_top_ranks`` output, using scores from all months."""
    cooldowns = get_cooldown_months(parse_award_history(honorees), months)
    return _with_eligibility(ranks, filter_contestants(scores), cooldowns).selectExpr(
        *RANKING_COLUMNS
    )


def get_top_eligible(
    scores: DataFrame, honorees: DataFrame, months: int = COOLDOWN_MONTHS
) -> DataFrame:
    """Return each contest's top eligible child with a non-null id, and their published rank.

    ``parish_rank`` is derived by counting the preceding rank slots, which avoids a full ranking.
    """
    contestants = filter_contestants(scores)
    awards = parse_award_history(honorees)
    flagged = _with_eligibility(
        contestants, contestants, get_cooldown_months(awards, months)
    )
    eligible = flagged.filter("repeat_eligible AND child_id IS NOT NULL")
    # Sorting by this struct in ascending order is equivalent to ``rank_order``.
    sort_key = """struct(-total_score AS deficit, child_id IS NULL AS no_child, child_id,
                         date_of_birth IS NULL AS no_birth, date_of_birth)"""
    top_eligible = eligible.groupBy(*CONTEST_KEY).agg(expr(f"min({sort_key}) AS best"))
    return (
        join_lookup(
            _with_rank_slots(contestants, awards),
            top_eligible,
            CONTEST_KEY,
            "inner",
            nulls_match=True,
        )
        .groupBy(*CONTEST_KEY, "best.child_id", expr("0 - best.deficit AS total_score"))
        .agg(expr(f"1 + sum(if({sort_key} < best, places, 0)) AS parish_rank"))
    )


def rank_order() -> list[Column]:
    """Return the sort order within a contest, with tie-breakers that make ranks deterministic."""
    return [
        desc("total_score"),
        asc_nulls_last("child_id"),
        asc_nulls_last("date_of_birth"),
    ]
