"""Test physical plan properties that the jobs depend on at scale."""

from __future__ import annotations

import re

import pytest

from storyhour.plans.daily_build import VIEWS
from storyhour.plans.warehouse import TABLE_LAYOUTS
from storyhour.queries.season import load_relations
from storyhour.session import session_settings


@pytest.fixture
def plan_of(spark, awkward_dir):
    def get_relation_plan(name: str) -> str:
        settings = {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with session_settings(spark, settings):
            df = load_relations(spark, awkward_dir)[name]
            return df._jdf.queryExecution().executedPlan().toString()

    return get_relation_plan


@pytest.mark.parametrize("name", [*TABLE_LAYOUTS, *VIEWS])
def test_no_python_udf_cross_join_forced_broadcast_or_global_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|Broadcast", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", ["dim_books", "monthly_scores", "silver_health_daily"])
def test_notes_field_is_pruned_except_for_bridge_table(plan_of, name):
    assert "notes:string" in plan_of("fact_session_books")
    assert "notes:string" not in plan_of(name)


def test_sessions_push_down_filter_shuffle_once_and_parse_timestamps_once(plan_of):
    plan = plan_of("fact_sessions")
    assert plan.count("Exchange") == 1
    assert "EqualTo(event_type,checkout)" in plan and "books" not in plan
    assert plan.count("regexp_extract(checked_in_at") == 1


def test_anomaly_report_prunes_unused_columns(plan_of):
    assert not re.search(
        "librarian_id|minutes_read|client_id", plan_of("anomaly_report")
    )


def test_metrics_use_at_most_thirteen_shuffles_without_broadcast(plan_of):
    assert plan_of("monthly_metrics").count("Exchange") <= 13
