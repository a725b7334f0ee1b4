"""Test the daily reports and anomaly flags against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest

from storyhour.operators import anomalies
from storyhour.queries.season import load_relations
from tests.support import checkin, checkout, make_relations, values

AS_OF = date(2024, 3, 30)


def make_branch_sessions(
    branch: str, daily_counts: list[int], every: int = 1
) -> list[dict]:
    """Build checkouts for distinct children on dates ``every`` days apart, starting 1 January."""
    days = [
        str(date(2024, 1, 1) + timedelta(days=every * step))
        for step in range(len(daily_counts))
    ]
    return [
        checkout(f"{branch}-{day}-{i}", day, branch_id=branch, child_id=f"c{i}")
        for day, count in zip(days, daily_counts)
        for i in range(count)
    ]


def seen(**march_days_by_branch: list[int]) -> list[dict]:
    return [
        checkout(f"{branch}{day}", f"2024-03-{day:02}", branch_id=branch)
        for branch, days in march_days_by_branch.items()
        for day in days
    ]


def test_branch_report_groups_unknown_branches_and_ignores_null_minutes(spark):
    minutes_by_branch = {"x": "10", "y": "15", "z": None}
    events = [
        checkout(branch, branch_id=branch, minutes_read=minutes)
        for branch, minutes in minutes_by_branch.items()
    ]
    assert values(make_relations(spark, events).branch_daily) == [
        ("2024-03-01", None, None, None, 3, 25, 12.5, 1, 0)
    ]


def test_health_reports_count_duplicates_and_missing_checkout_times(spark):
    events = [
        checkout("a"),
        checkout("a"),
        checkout("b", checked_out_at=None),
        checkin("c"),
    ]
    relations = make_relations(spark, events)
    assert values(relations.bronze_health_daily) == [
        ("2024-03-01", 4, 3, 1, 0, 0, 0, 0, 2, 1)
    ]
    assert values(relations.silver_health_daily) == [
        ("2024-03-01", 3, 1, 2, 0, 1, 0, 0, 0)
    ]


def test_reports_are_sorted_newest_first(spark, awkward_dir):
    def date_desc_key(row):
        return -date.fromisoformat(row.partition_dt).toordinal()

    sort_keys = {
        "bronze_health_daily": date_desc_key,
        "silver_health_daily": date_desc_key,
        "branch_daily": lambda row: (date_desc_key(row), -row.total_sessions),
        "anomaly_report": lambda row: (
            date_desc_key(row),
            row.flag_type,
            (row.branch_name is None, row.branch_name),
        ),
    }
    for name, sort_key in sort_keys.items():
        keys = [
            sort_key(row) for row in load_relations(spark, awkward_dir)[name].collect()
        ]
        assert keys == sorted(keys)


def test_spike_requires_min_volume_min_history_and_three_times_rounded_mean(spark):
    events = [
        *make_branch_sessions("spike", [2] * 7 + [6]),
        *make_branch_sessions("thirds", [2] * 6 + [1] * 3 + [6]),
        *make_branch_sessions("below-ratio", [2] * 7 + [5]),
        *make_branch_sessions("short-history", [2] * 6 + [6]),
        *make_branch_sessions("quiet", [1] * 7 + [4]),
        *make_branch_sessions("mean-rounded-up", [2] * 6 + [1] * 3 + [5]),
    ]
    baseline_df = anomalies.compute_rolling_baseline(
        make_relations(spark, events).labelled_days
    )
    assert values(
        anomalies.detect_spikes(baseline_df), "branch_id", "spike_ratio", "notes"
    ) == [
        ("spike", 3.0, "6 sessions vs 28-day avg of 2.0 (3.0x baseline)"),
        ("thirds", 3.59, "6 sessions vs 28-day avg of 1.67 (3.6x baseline)"),
    ]


def test_old_days_count_toward_row_baseline_but_not_calendar_baseline(spark):
    events = make_branch_sessions(
        "weekly", [2] * 7 + [6], every=7
    ) + make_branch_sessions("often", [2] * 7 + [6], every=4)
    relations = make_relations(spark, events)
    row_based_df = anomalies.detect_spikes(
        anomalies.compute_rolling_baseline(relations.labelled_days)
    )
    assert values(row_based_df, "branch_id") == ["often", "weekly"]
    assert values(
        anomalies.detect_spikes_calendar(relations.branch_days), "branch_id"
    ) == ["often"]


def test_silence_detection_checks_recently_active_branches_on_recent_observed_days(
    spark,
):
    branches = [("A", "Hill", "North", "East")]
    branch_days_df = make_relations(
        spark, seen(A=[2], B=[1], C=[22, 23]), branches=branches
    ).labelled_days
    assert values(anomalies.detect_silence(branch_days_df, AS_OF), "notes") == [
        "No sessions recorded at Hill on 2024-03-23 despite activity in the past 28 days"
    ]


def test_only_calendar_based_detection_flags_total_outage(spark):
    relations = make_relations(spark, seen(A=[23, 24, 25, 27, 28, 29, 30]))
    assert anomalies.detect_silence(relations.labelled_days, AS_OF).isEmpty()
    flags_df = anomalies.detect_silence_calendar(relations.branch_days, AS_OF)
    assert values(flags_df) == [("2024-03-26", "A", True)]


def test_concentration_threshold_is_inclusive_and_flags_ties(spark):
    children_by_branch = {
        "half": "aabc",
        "even": "aabb",
        "few": "aaa",
        "diluted": "aabcd",
        "most": "aaaabc",
    }
    events = [
        checkout(f"{branch}{i}", branch_id=branch, child_id=child)
        for branch, children in children_by_branch.items()
        for i, child in enumerate(children)
    ]
    relations = make_relations(spark, events)
    get_flags = partial(
        anomalies.detect_concentration, relations.labelled_days, relations.child_days
    )
    assert values(get_flags(), "branch_id", "notes") == [
        ("even", "Child a accounts for 2 of 4 sessions (50.0%)"),
        ("even", "Child b accounts for 2 of 4 sessions (50.0%)"),
        ("half", "Child a accounts for 2 of 4 sessions (50.0%)"),
        ("most", "Child a accounts for 4 of 6 sessions (66.7%)"),
    ]
    assert values(get_flags(share=0.6), "branch_id") == ["most"]
    with pytest.raises(ValueError):
        get_flags(share=1.1)


def test_low_share_threshold_flags_only_children_tied_for_most_sessions(spark):
    events = [checkout(f"s{i}", child_id=child) for i, child in enumerate("aaabbbcccd")]
    relations = make_relations(spark, events)
    for share, expected in ((0.05, "abc"), (0.3, "abc"), (0.3000001, "")):
        flags_df = anomalies.detect_concentration(
            relations.labelled_days, relations.child_days, share
        )
        assert values(flags_df, "top_child_id") == list(expected)


def test_late_arriving_sessions_distinguish_offline_from_closed_branch(spark):
    late_event = checkout("held", "2024-03-04", branch_id="A", dt="2024-03-06")
    sessions_df = make_relations(spark, [*seen(A=[1, 6, 9]), late_event]).fact_sessions
    assert values(anomalies.detect_branch_outages(sessions_df, date(2024, 3, 12))) == [
        ("A", date(2024, 3, 2), date(2024, 3, 5), 4, False, 1),
        ("A", date(2024, 3, 10), date(2024, 3, 12), 3, True, 0),
    ]
