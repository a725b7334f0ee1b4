"""Test individual data quality checks, the full suite and the build's quality gate."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from storyhour.operators import quality
from storyhour.plans import validation
from storyhour.plans.warehouse import Warehouse
from tests.support import make_book, checkout, make_relations, values

BRANCHES = [("b1", "Hill", "North", "East")]


@pytest.fixture(scope="module")
def defects(spark):
    rows = [
        (1, "a", -0.01, 1, 2),
        (2, "a", 0.0, 1, 1),
        (3, " \t", 100.0, 2, 1),
        (4, None, 100.01, 1, None),
        (5, None, None, 1, None),
    ]
    return spark.createDataFrame(
        rows, "id int, name string, score double, start int, stop int"
    )


def test_row_checks_handle_nulls_and_inclusive_bounds(defects):
    assert values(quality.check_not_null(defects, "name"), "id") == [4, 5]
    assert values(quality.check_between(defects, "score"), "id") == [1, 4]
    assert values(quality.check_non_negative(defects, "score"), "id") == [1]
    assert values(quality.check_ordered(defects, "start", "stop"), "id") == [3]
    assert values(quality.check_not_blank(defects, "name"), "id") == [3]


def test_group_checks_differ_in_null_handling(defects):
    assert values(quality.check_unique(defects, "name")) == [("a", 2)]
    assert values(quality.check_unique_combination(defects, ["name", "stop"])) == [
        (None, None, 2)
    ]
    assert values(quality.check_accepted_values(defects, "name", ["a"])) == [(" \t", 1)]
    assert values(quality.check_single_winner(defects, ["name"], "start")) == [
        (None, 2),
        ("a", 2),
    ]
    assert values(
        quality.check_references(defects, "name", defects.filter("id > 2"))
    ) == [("a", 2)]


def test_failure_counts_match_violation_rows(defects):
    checks = [
        quality.not_null("name"),
        quality.non_negative("id"),
        quality.unique("start"),
    ]
    assert values(quality.count_failures(defects, checks)) == [
        ("non_negative", "id", 0),
        ("not_null", "name", 2),
        ("unique", "start", 1),
    ]


def test_freshness_uses_wall_clock_hours_across_dst_transition(spark):
    dates_df = spark.createDataFrame(
        [("2024-03-09",), ("2024-03-10",), ("soon",)], "dt string"
    )
    check_times = [
        datetime(2024, 3, 9, 23, 30),
        datetime(2024, 3, 11),
        datetime(2024, 3, 12),
    ]
    freshness_df = quality.check_source_freshness(
        dates_df, "dt", [*check_times, datetime(2024, 3, 12, 0, 15)]
    )
    assert values(freshness_df, "max_loaded_at") == [date(2024, 3, 10)] * 4
    assert values(freshness_df, "age_hours", "status") == [
        (-0.5, "pass"),
        (24.0, "pass"),
        (48.0, "warn"),
        (48.25, "error"),
    ]


def test_all_34_checks_pass_on_clean_input(spark):
    events = [checkout(f"s{i}", books=[make_book("Owl", "Nature")]) for i in range(4)]
    relations = make_relations(spark, events, branches=BRANCHES).computing_once(
        "monthly_scores"
    )
    assert values(validation.quality_suite(relations), "passed") == [True] * 34


def test_gated_build_skips_only_tables_downstream_of_failure(spark, tmp_path):
    events = [checkout(f"s{i}", books=[make_book("No Genre")]) for i in range(4)]
    warehouse = Warehouse.in_folder(spark, str(tmp_path))
    statuses_df = validation.run_gated_build(
        make_relations(spark, events, branches=BRANCHES), warehouse
    )
    assert values(statuses_df) == [
        ("anomaly_report", "passed", 1, 0),
        ("dim_books", "failed", 1, 1),
        ("fact_session_books", "passed", 4, 0),
        ("fact_sessions", "passed", 4, 0),
        ("monthly_rankings", "skipped", None, None),
        ("monthly_scores", "skipped", None, None),
    ]
    assert not (tmp_path / "gold").exists()
    results_df = validation.check_results(warehouse).read().selectExpr("inline(checks)")
    assert values(results_df.filter("failures > 0")) == [
        ("not_null", "book_genre", 1, True)
    ]


def test_failed_table_does_not_overwrite_last_valid_version(spark, tmp_path):
    warehouse = Warehouse.in_folder(spark, str(tmp_path))
    warehouse.publish(
        "fact_sessions", make_relations(spark, [checkout("good")]).fact_sessions
    )
    invalid_event = checkout("bad", minutes_read="-500", books=[make_book("No Genre")])
    statuses_df = validation.run_gated_build(
        make_relations(spark, [invalid_event]), warehouse
    )
    assert ("fact_sessions", "failed") in values(statuses_df, "relation", "status")
    assert values(warehouse.read("fact_sessions"), "session_id", "minutes_read") == [
        ("good", 30)
    ]
