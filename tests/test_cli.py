"""Tests for the CLI, using JSON directories and a CSV file laid out as in a deployment."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from storyhour.cli import main
from storyhour.plans.warehouse import Warehouse
from storyhour.streaming.events import EventIngest, RejectedLines
from storyhour.streaming.sessions import BranchDaily
from tests.support import make_book, checkout, values


def put(path, *records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(map(json.dumps, records)))


@pytest.fixture
def sources(tmp_path) -> list[str]:
    event = checkout("s", parish=None, books=[make_book("No Genre")])
    put(tmp_path / "events/dt=2024-03-01/kiosk.json", event, "not an event")
    put(tmp_path / "children/c1.json", {"child_id": "c1", "parish": "South"})
    put(
        tmp_path / "honorees/2023-01/c1.json",
        {"child_id": "c1", "score_month": "2023-01-01"},
    )
    (tmp_path / "branches").write_text(
        "branch_id,branch_name,parish,county\nb1,Hill,North,East\n"
    )
    formats = {
        "events": "json",
        "children": "json",
        "honorees": "json",
        "branches": "csv",
    }
    options = [
        (f"--{name}", f"{tmp_path}/{name}", fmt) for name, fmt in formats.items()
    ]
    options.append(("--quarantine", f"{tmp_path}/quarantine"))
    return [arg for option in options for arg in option]


@pytest.fixture
def layers(tmp_path, sources) -> list[str]:
    return [*sources, "--silver", f"{tmp_path}/silver", "--gold", f"{tmp_path}/gold"]


def test_build_then_sql_and_check_commands(spark, tmp_path, layers, caplog):
    assert main(["build", *layers], spark) == 0
    assert (
        Warehouse.in_folder(spark, str(tmp_path)).table("dim_books").label()
        in caplog.text
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/rejected_events").count() == 1
    query = "SELECT parish, total_score FROM monthly_rankings"
    assert main(["sql", query, *layers, "--output", f"{tmp_path}/answer"], spark) == 0
    assert values(spark.read.parquet(f"{tmp_path}/answer")) == [("South", 14.0)]
    assert main(["check", *layers], spark) == 1


def test_check_raises_when_tables_are_missing(spark, layers):
    with pytest.raises(FileNotFoundError, match="fact_sessions"):
        main(["check", *layers], spark)


def test_failed_quality_gate_and_stale_events_exit_nonzero(spark, sources, layers):
    assert main(["gated-build", *layers], spark) == 1
    assert main(["freshness", *sources, "--as-of", "2024-03-02T12:00"], spark) == 0
    assert main(["freshness", *sources, "--as-of", "2024-03-03T12:00"], spark) == 1


def test_intake_adds_pending_files_to_history(spark, tmp_path, layers):
    put(
        tmp_path / "new/event/dt=2024-03-02/kiosk.json",
        checkout("t", "2024-03-02", parish=None),
    )
    put(tmp_path / "new/child/c1.json", {"child_id": "c1", "parish": "West"})
    put(
        tmp_path / "new/honoree/c1.json",
        {"child_id": "c1", "score_month": "2024-02-01"},
    )
    pending_args = [
        f"--{kind}-files={tmp_path}/new/{kind}"
        for kind in ("event", "child", "honoree")
    ]
    assert (
        main(["intake", *layers, *pending_args, "--store", f"{tmp_path}/store"], spark)
        == 0
    )
    rankings_df = Warehouse.in_folder(spark, str(tmp_path)).read("monthly_rankings")
    # The child now has two awards, so appears twice in the rankings.
    assert values(
        rankings_df, "parish", "total_sessions", "repeat_eligible", "parish_rank"
    ) == [
        ("West", 2, False, 1),
        ("West", 2, False, 2),
    ]


def test_streams_read_json_lines_from_landing_directory(spark, tmp_path, sources):
    for job in ("ingest", "branch-daily"):
        assert (
            main(["stream", job, *sources, "--store", f"{tmp_path}/{job}"], spark) == 0
        )
    totals_df = EventIngest(spark, f"{tmp_path}/ingest").daily_totals()
    assert values(totals_df) == [("2024-03-01", 1, 1, 1, 1)]
    report_df = BranchDaily(
        spark, f"{tmp_path}/branch-daily", branches=None
    ).report.read()
    assert values(report_df, "branch_name", "total_sessions") == [("Hill", 1)]
    rejected_df = RejectedLines(
        spark, f"{tmp_path}/quarantine/branch-daily-stream"
    ).lines.read()
    assert values(rejected_df, "line") == ['"not an event"']
    with pytest.raises(StreamingQueryException, match="give a quarantine"):
        main(
            ["stream", "bronze-health", *sources[:-2], "--store", f"{tmp_path}/strict"],
            spark,
        )


def test_query_command_runs_query_by_name(spark, awkward_dir, capsys):
    assert main(["query", "check_accepted_values", "--data", awkward_dir], spark) == 0
    assert "CHECKOUT" in capsys.readouterr().out
    for helper in ("arrived_before", "read_event_file_table"):
        with pytest.raises(SystemExit):
            main(["query", helper], spark)
