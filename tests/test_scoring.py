"""Test metrics, scores, age brackets, award cooldown and ranks against hand-calculated results."""

from __future__ import annotations

from datetime import datetime

import pytest

from storyhour.operators import leaderboard, scoring
from tests.support import make_book, checkout, make_dataframe, make_relations, values

METRICS_SCHEMA = """
    child_id string, parish string, date_of_birth string, score_month timestamp_ntz,
    visit_days long, total_sessions long, sessions_with_books long, total_books long,
    genre_count long, completeness_ratio double"""


def make_metrics_row(child_id, month=5, counts=(1, 1, 0, 0, 0), born="2015-06-01"):
    return (child_id, "North", born, datetime(2024, month, 1), *counts, 0.0)


def compute_scores(spark, *rows, rules=scoring.DEFAULT_RULES):
    return scoring.monthly_scores(
        spark.createDataFrame(list(rows), METRICS_SCHEMA), rules
    )


def make_awards_df(spark, *rows):
    return make_dataframe(spark, "monthly_honorees", rows)


def test_published_book_count_includes_join_fanout_but_deduped_count_does_not(spark):
    event = checkout(
        "s",
        books=[
            make_book("Owl", "Nature"),
            make_book("Fox", "Nature"),
            make_book("Moon"),
        ],
    )
    relations = make_relations(spark, [event] * 2, children=[("c1", "North", None)] * 5)
    columns = ("total_sessions", "total_books", "genre_count")
    assert values(relations.monthly_metrics, *columns) == [(1, 2 * 2 * 3 * 5, 1)]
    assert values(relations.monthly_scores_deduped, *columns) == [(1, 3, 1)]


def test_duplicate_event_fanout_is_counted_without_join_explosion(spark):
    relations = make_relations(
        spark, [checkout("s", books=[make_book("Owl")])] * 100_000
    )
    assert values(relations.monthly_metrics, "total_books") == [10**10]


def test_session_counts_once_per_coalesced_profile(spark):
    null_overrides = [
        {},
        {"parish": None},
        {"date_of_birth": None},
        {"parish": None, "date_of_birth": None},
    ]
    profiles_by_session = {
        "all": null_overrides,
        "all too": null_overrides,
        "crossed": null_overrides[1:3],
        "plain": null_overrides[:1],
        None: null_overrides,
    }
    events = [
        checkout(session, **fields)
        for session, profiles in profiles_by_session.items()
        for fields in profiles
    ]
    children = [("c1", "North", "2015-06-01"), ("c1", "South", "2015-06-01")]
    metrics_df = make_relations(spark, events, children).monthly_metrics
    assert values(metrics_df, "parish", "total_sessions") == [
        ("North", 4),
        ("South", 3),
    ]


def test_building_metrics_plan_triggers_no_spark_job(spark):
    relations = make_relations(spark, [checkout("s")], [("c1", "North", None)])
    unreadable_df = relations.children.repartition(2).filter(
        "boolean(raise_error('it was read'))"
    )
    assert (
        "genre_count" in relations.using(children=unreadable_df).monthly_metrics.columns
    )


def test_placeholder_id_with_many_profiles_avoids_join_explosion(spark):
    events = [checkout(f"s{i}", child_id="guest", parish=None) for i in range(30_000)]
    children = [("guest", f"Parish {i}", None) for i in range(30_000)]
    histogram_df = (
        make_relations(spark, events, children)
        .monthly_metrics.groupBy("total_sessions")
        .count()
    )
    assert values(histogram_df) == [(30_000, 30_000)]


def test_genre_count_is_exact_at_high_cardinality(spark):
    catalogue = [make_book(f"Book {i}", f"Genre {i:03}") for i in range(200)]
    books_by_session = {
        "a1": catalogue[:150],
        "a2": catalogue[50:],
        "b1": catalogue[-1:],
        "b2": catalogue[-2:],
        "b3": [],
    }
    events = [
        checkout(session, child_id=session[0], books=books)
        for session, books in books_by_session.items()
    ]
    relations = make_relations(spark, events)
    columns = (
        "child_id",
        "total_sessions",
        "total_books",
        "genre_count",
        "completeness_ratio",
    )
    for scores_df in (relations.monthly_scores, relations.monthly_scores_deduped):
        assert values(scores_df, *columns) == [
            ("a", 2, 300, 200, 1.0),
            ("b", 3, 3, 2, 2 / 3),
        ]


def test_registry_fills_null_parish_and_parish_change_splits_monthly_metrics(spark):
    events = [
        checkout(f"s{i}", parish=parish) for i, parish in enumerate(["A", "B", None])
    ]
    relations = make_relations(spark, events, children=[("c1", "A", None)])
    assert values(relations.monthly_metrics, "parish", "total_sessions") == [
        ("A", 2),
        ("B", 1),
    ]
    assert values(relations.monthly_scores_deduped, "parish", "total_sessions") == [
        ("B", 3)
    ]


def test_score_month_uses_checkin_time_without_timezone_conversion(spark):
    timestamps = {
        "checked_in_at": "2024-01-31T22:30:00-05:00",
        "checked_out_at": "2024-02-01T00:10:00Z",
    }
    metrics_df = make_relations(
        spark, [checkout("s", dt="2024-03-05", **timestamps)]
    ).monthly_metrics
    assert values(metrics_df, "score_month", "completeness_ratio") == [
        (datetime(2024, 1, 1), 0.0)
    ]


def test_total_score_sums_capped_components(spark):
    scores_df = compute_scores(
        spark,
        make_metrics_row("a", counts=(8, 8, 6, 10, 3)),
        make_metrics_row("b", counts=(20, 20, 20, 30, 7)),
        make_metrics_row("c", counts=(1, 0, 0, 0, 0)),
        make_metrics_row("d", counts=(1, 16, 1, 1, 0)),
    )
    assert values(scores_df, "child_id", *scoring.SCORE_COMPONENTS, "total_score") == [
        ("a", 20.0, 15.0, 12.0, 7.5, 54.5),
        ("b", 40.0, 30.0, 20.0, 10.0, 100.0),
        ("c", 2.5, 0.0, 0.0, 0.0, 2.5),
        ("d", 2.5, 1.5, 0.0, 0.63, 4.63),
    ]


def test_custom_rules_override_points_and_targets(spark):
    rules = scoring.ScoringRules(25, 25, 25, 25, target_books=10)
    scores_df = compute_scores(
        spark, make_metrics_row("a", counts=(1, 8, 6, 10, 3)), rules=rules
    )
    assert values(scores_df, *scoring.SCORE_COMPONENTS) == [(1.56, 25.0, 15.0, 18.75)]
    with pytest.raises(ValueError):
        scoring.ScoringRules(target_books=0)


def test_age_brackets_use_age_at_start_of_month(spark):
    expected = {
        "2018-03-02": None,
        "2018-03-01": "Primary",
        "2012-03-02": "Primary",
        "2012-03-01": "Secondary",
        "2012-02-29": "Secondary",
        "2030-01-01": None,
        "01/03/2012": "Unknown",
        None: "Unknown",
    }
    scores_df = compute_scores(
        spark,
        *[make_metrics_row("c", month=3, born=birth_date) for birth_date in expected],
    )
    brackets_df = leaderboard.age_brackets(scores_df)
    assert dict(values(brackets_df, "date_of_birth", "age_bracket")) == expected


def test_award_one_to_three_months_earlier_makes_child_ineligible(spark):
    expected = {
        "2024-01-31": True,
        "2024-02-01": False,
        "2024-03-31": False,
        "2024-04-01": False,
        "2024-04-15": True,
        "2024-05-01": True,
        "April": True,
    }
    scores_df = compute_scores(
        spark, *[make_metrics_row(award_date) for award_date in expected]
    )
    eligibility_df = leaderboard.compute_repeat_eligibility(
        scores_df, make_awards_df(spark, *zip(expected, expected))
    )
    assert dict(values(eligibility_df, "child_id", "repeat_eligible")) == expected


def test_published_rankings_have_one_row_per_award_and_break_ties_by_lowest_id(spark):
    tied_rows = [make_metrics_row(child) for child in ("c", None, "b")]
    scores_df = compute_scores(
        spark, make_metrics_row("z", counts=(9, 9, 0, 0, 0)), *tied_rows
    )
    awards_df = make_awards_df(
        spark, ("z", "2022-01-01"), ("z", "2022-06-01"), (None, "2024-04-01")
    )
    expected = [(1, "z"), (2, "z"), (3, "b"), (4, "c"), (5, None)]
    columns = ("parish_rank", "child_id")
    assert (
        values(leaderboard.monthly_rankings(scores_df, awards_df), *columns) == expected
    )
    assert (
        values(leaderboard.build_top_n_leaderboard(scores_df, awards_df, 3), *columns)
        == expected[:3]
    )
    per_month_df = leaderboard.monthly_rankings_per_month(scores_df, awards_df)
    assert values(per_month_df, *columns) == [(1, "z"), (2, "b"), (3, "c"), (4, None)]


def test_one_ineligible_month_makes_all_published_months_ineligible(spark):
    scores_df = compute_scores(
        spark, *[make_metrics_row("a", month) for month in (1, 2, 6)]
    )
    awards_df = make_awards_df(spark, ("a", "2024-01-01"))

    def get_eligibility(rank_fn):
        monthly_rows = values(
            rank_fn(scores_df, awards_df), "score_month", "repeat_eligible"
        )
        return [eligible for _, eligible in monthly_rows]

    assert get_eligibility(leaderboard.monthly_rankings) == [False, False, False]
    assert get_eligibility(leaderboard.monthly_rankings_per_month) == [
        True,
        False,
        True,
    ]
