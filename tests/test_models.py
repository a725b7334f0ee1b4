"""Test that each model beats a naive baseline on held-out data without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from storyhour.models import forecast, genres, lapses, minutes
from storyhour.operators.metrics import SCORE_KEY
from storyhour.operators.scoring import SCORE_COMPONENTS
from storyhour.queries import estimates
from storyhour.queries.season import load_relations
from storyhour.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_book,
    checkout,
    make_relations,
    run_sql,
    values,
    write_tables,
)

MAY = date(2024, 5, 1)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def sessions(spark, sample_dir):
    relations = load_relations(spark, sample_dir)
    return materialize(
        relations.sessions(*relations.stage_checkouts.columns), "sessions"
    )


def test_genre_imputation_beats_majority_class_without_leakage(spark, sample_dir):
    predictions_df = estimates.genre_imputation(spark, sample_dir)
    pdf = to_pandas(predictions_df)
    train_genres = pdf[pdf.role == "train"].book_genre
    test_pdf = pdf[pdf.role == "test"]
    accuracy = (test_pdf.predicted_genre == test_pdf.book_genre).mean()
    assert accuracy >= (test_pdf.book_genre == train_genres.mode()[0]).mean() + 0.25
    assert pdf.predicted_genre.isin(train_genres).all()

    masked_df = load_relations(spark, sample_dir).dim_books.selectExpr(
        "book_key",
        "concat(' ', upper(book_title)) AS book_title",
        "if(book_key < '4', 'Hidden', book_genre) AS book_genre",
    )
    columns = ("book_key", "predicted_genre")
    assert values(genres.impute_genres(masked_df), *columns) == values(
        predictions_df, *columns
    )


def test_minutes_imputation_beats_median_without_leakage(spark, sample_dir, sessions):
    estimates_df = estimates.auto_checkout_minutes(spark, sample_dir)
    test_pdf = to_pandas(estimates_df.where("role = 'test'"))
    train_filter = "NOT is_auto_checkout AND partition_dt < '2024-05-01'"
    train_df = sessions.where(f"{train_filter} AND minutes_read BETWEEN 0 AND 1440")
    median = train_df.agg(F.median("minutes_read")).first()[0]
    mae = (test_pdf.minutes_read - test_pdf.estimated_minutes).abs().mean()
    assert mae <= 0.9 * (test_pdf.minutes_read - median).abs().mean()

    masked_minutes = expr(
        f"if(NOT ({train_filter}) AND minutes_read BETWEEN 0 AND 1440, 1, minutes_read)"
    )
    masked_estimates_df = minutes.impute_auto_checkout_minutes(
        sessions.withColumn("minutes_read", masked_minutes), MAY
    )
    assert_same_rows(
        masked_estimates_df.drop("minutes_read"), estimates_df.drop("minutes_read")
    )


def test_estimated_minutes_are_null_without_training_data(sessions):
    estimates_df = minutes.impute_auto_checkout_minutes(sessions, date(2000, 1, 1))
    assert set(values(estimates_df, "estimated_minutes")) == {None}


def test_lapse_risk_meets_auc_threshold_without_leakage(spark, sample_dir, sessions):
    pdf = to_pandas(estimates.reader_lapse_risk(spark, sample_dir)).sort_values(
        "child_id"
    )
    lapsed_count = pdf.lapsed.sum()
    retained_count = (~pdf.lapsed).sum()
    auc = (
        pdf.lapse_risk.rank()[pdf.lapsed].mean() - (lapsed_count + 1) / 2
    ) / retained_count
    assert auc >= 0.68

    sessions_pdf = to_pandas(sessions).dropna(subset="child_id")
    months = sessions_pdf.checked_in_at.dt.strftime("%Y-%m")
    april_counts = Counter(sessions_pdf.child_id[months == "2024-04"])
    assert dict(zip(pdf.child_id, pdf.april_sessions)) == april_counts
    assert (
        pdf.lapsed != pdf.child_id.isin(sessions_pdf.child_id[months == "2024-05"])
    ).all()

    before_may_df = sessions.where("checked_in_at < '2024-05-01'")
    backtest_pdf = to_pandas(
        lapses.predict_reader_lapse_risk(before_may_df, date(2024, 4, 1))
    )
    assert list(backtest_pdf.sort_values("child_id").lapse_risk) == list(pdf.lapse_risk)


def test_forecast_beats_flat_mean_without_leakage(spark, sample_dir, sessions):
    forecasts_df = estimates.branch_session_forecast(spark, sample_dir)
    pdf = to_pandas(forecasts_df)
    total_abs_error = (pdf.actual_sessions - pdf.forecast_sessions).abs().sum()
    assert total_abs_error <= 0.97 * (pdf.actual_sessions - pdf.flat_mean).abs().sum()

    sessions_pdf = to_pandas(sessions).dropna(subset="branch_id")
    days = sessions_pdf.checked_in_at.dt.date
    daily_counts = Counter(zip(sessions_pdf.branch_id, days))
    recent_counts = Counter(
        sessions_pdf.branch_id[days.between(date(2024, 4, 27), date(2024, 5, 24))]
    )
    forecast_days = [date(2024, 5, day) for day in range(25, 32)]
    assert values(forecasts_df.drop("forecast_sessions")) == [
        (branch, day, daily_counts[branch, day], recent_counts[branch] / 28)
        for branch in sorted(recent_counts)
        for day in forecast_days
    ]

    train_df = sessions.where("checked_in_at < '2024-05-25'")
    backtest_df = forecast.forecast_branch_sessions(train_df, date(2024, 5, 24))
    assert_same_rows(
        backtest_df.drop("actual_sessions"), forecasts_df.drop("actual_sessions")
    )


def test_clock_reset_outlier_does_not_lower_new_branch_forecast(spark):
    events = [
        checkout(f"{day}-{i}", f"2024-05-{day}")
        for day in range(18, 25)
        for i in range(9)
    ]
    sessions_df = make_relations(
        spark, [*events, checkout("reset", "2001-01-01")]
    ).fact_sessions
    forecasts_df = forecast.forecast_branch_sessions(sessions_df, date(2024, 5, 24))
    assert values(forecasts_df, "forecast_sessions") == [9] * 7


def test_manipulation_risk_agrees_with_held_out_review_labels(spark, large_sample_dir):
    reviews_df = spark.read.parquet(f"{large_sample_dir}/manipulation_reviews.parquet")
    risks_df = estimates.manipulation_risk(spark, large_sample_dir)
    monthly_risks_df = risks_df.selectExpr(
        "child_id", "string(date(score_month)) score_month", "risk_score"
    )
    labelled_pdf = to_pandas(
        monthly_risks_df.join(reviews_df, ["child_id", "score_month"])
    )
    manipulated_scores = labelled_pdf.risk_score[
        labelled_pdf.verdict == "manipulated"
    ].to_numpy()
    genuine_scores = labelled_pdf.risk_score[
        labelled_pdf.verdict == "genuine"
    ].to_numpy()
    assert (manipulated_scores[:, None] > genuine_scores).mean() >= 0.9


def test_segments_use_nearest_centroid_and_explain_most_variance(spark, sample_dir):
    scores_pdf = run_sql(sample_dir, "monthly_scores").to_pandas()
    pdf = to_pandas(estimates.reader_segments(spark, sample_dir)).merge(
        scores_pdf, on=list(SCORE_KEY)
    )
    assert len(pdf) == len(scores_pdf)
    features = pdf[list(SCORE_COMPONENTS)].to_numpy()
    centroids = np.stack(pdf.groupby("segment").centre.first())
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 5 and (squared_distances.argmin(axis=1) == pdf.segment).all()
    )
    assert np.allclose(squared_distances.min(axis=1), pdf.squared_distance)
    assert (
        pdf.squared_distance.sum()
        <= 0.2 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def split_reading_history_at_may(data_dir: str) -> tuple[dict, dict]:
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql(data_dir, "fact_session_books").to_pylist():
        if row["child_id"] is not None:
            split = history if row["partition_dt"] < str(MAY) else holdout
            split[row["child_id"]].add(row["book_key"])
    return dict(history), dict(holdout)


def get_validated_suggestions(spark, data_dir: str, history: dict) -> dict:
    """Return suggestions by child, asserting each gets as many unread books as exist, up to ten."""
    suggestions = defaultdict(list)
    catalogue = set().union(*history.values())
    for child, rank, key in values(estimates.book_recommendations(spark, data_dir)):
        suggestions[child].append(key)
        assert rank == len(suggestions[child]) and key in catalogue - history[child]
    for child, books_read in history.items():
        assert (
            len(set(suggestions[child]))
            == len(suggestions[child])
            == min(10, len(catalogue - books_read))
        )
    return suggestions


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    history, holdout = split_reading_history_at_may(sample_dir)
    reader_counts = Counter(
        key for books_read in history.values() for key in books_read
    )
    books_by_popularity = sorted(
        reader_counts, key=lambda key: (-reader_counts[key], key)
    )
    baseline = {
        child: [key for key in books_by_popularity if key not in books_read][:10]
        for child, books_read in history.items()
    }

    def count_hits(suggestions: dict) -> int:
        return sum(
            not holdout.get(child, set()).isdisjoint(suggestions[child])
            for child in history
        )

    assert count_hits(
        get_validated_suggestions(spark, sample_dir, history)
    ) > count_hits(baseline)


def test_recommendations_span_genres_and_exclude_read_books(spark, tmp_path):
    tales = [make_book(f"Tale {i}", "Tales") for i in range(14)]
    books_by_child = {
        "rare": [make_book("Ode", "Odes")],
        "most": tales[:9],
        "all": [*tales, make_book("Ode")],
    }
    events = [
        checkout(child, child_id=child, books=books)
        for child, books in books_by_child.items()
    ]
    data_dir = write_tables(tmp_path, {"bronze_checkouts_raw": events})
    suggestions = get_validated_suggestions(
        spark, data_dir, split_reading_history_at_may(data_dir)[0]
    )
    assert {child: len(suggestions[child]) for child in books_by_child} == {
        "rare": 10,
        "most": 6,
        "all": 0,
    }


def test_manipulation_risk_ranks_injected_anomalies_above_frequent_reader(
    spark, tmp_path
):
    def make_visit(child, day, start="10:00", end="10:30", book_count=1):
        day = f"2024-03-{day:02}"
        books = [make_book(f"Tale {i}") for i in range(book_count)]
        fields = {
            "child_id": child,
            "checked_in_at": f"{day}T{start}:00Z",
            "minutes_read": "5",
        }
        return checkout(f"{child}-{day}-{start}", day, end, books=books, **fields)

    events = [
        make_visit(f"c{i}", day, book_count=1 + i % 2)
        for i in range(60)
        for day in range(1, 2 + i % 5)
    ]
    events += [make_visit("keen", day, end="11:30") for day in range(1, 29)]
    events += [
        make_visit("bursts", 1, f"1{hour}:00", f"1{hour}:05") for hour in range(6)
    ]
    events += [
        make_visit("doubled", day, start)
        for day in (1, 2)
        for start in ("10:00", "10:01")
    ]
    events += [make_visit("padded", 1, book_count=40)]
    data_dir = write_tables(tmp_path, {"bronze_checkouts_raw": events})
    risks_df = estimates.manipulation_risk(spark, data_dir)
    ranked_rows = sorted(risks_df.collect(), key=lambda row: row.risk_rank)
    assert [row.risk_rank for row in ranked_rows] == list(range(1, 65))
    assert [row.child_id for row in ranked_rows[:3]] == ["bursts", "doubled", "padded"]
    assert ranked_rows[2].main_signal == "books_per_hour"


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (estimates.genre_imputation, "predicted_genre IS NOT NULL"),
        (estimates.auto_checkout_minutes, "estimated_minutes BETWEEN 0 AND 1440"),
        (estimates.reader_lapse_risk, "lapse_risk BETWEEN 0 AND 1"),
        (estimates.branch_session_forecast, "forecast_sessions BETWEEN 0 AND 1000"),
        (
            estimates.reader_segments,
            "segment BETWEEN 0 AND 4 AND squared_distance >= 0",
        ),
        (estimates.book_recommendations, "suggestion_rank BETWEEN 1 AND 10"),
        (estimates.manipulation_risk, "risk_score >= 0 AND risk_rank >= 1"),
    ],
)
def test_models_handle_edge_case_and_empty_input(
    spark, awkward_dir, empty_dir, query, is_sound
):
    assert values(query(spark, awkward_dir).selectExpr(is_sound).distinct()) == [
        (True,)
    ]
    assert query(spark, empty_dir).isEmpty()
