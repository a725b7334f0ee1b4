"""Tests for the JSON and branch CSV readers. All malformed input is synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from storyhour.sources import inputs, json_files
from tests.support import (
    assert_same_rows,
    make_book,
    checkout,
    make_dataframe,
    make_events_df,
    values,
)

WRITTEN_AT = datetime(2024, 6, 1)


def parse_child_bodies(spark, bodies):
    files = [(f"{index}.json", WRITTEN_AT, body) for index, body in enumerate(bodies)]
    return json_files.parse_child_files(make_dataframe(spark, "child_files", files))


def test_accepts_only_files_with_exactly_one_json_object(spark):
    bodies = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[{}]",
        "{",
        "{} {}",
        "{},{}",
        "{} extra",
        "{}]}",
    ]
    bodies += [
        "{'child_id': 'c'}",
        '{"child_id": NaN}',
        '{"child_id": "c",}',
        '{}],"seal":0}',
    ]
    parsed = parse_child_bodies(spark, [*bodies, "\n{ }\n"])
    assert values(json_files.select_rejected(parsed), "body") == sorted(bodies)
    assert values(json_files.select_accepted_children(parsed)) == [(None, None, None)]


def test_parses_fields_as_strings_with_case_sensitive_names(spark):
    bodies = [
        '{"parish": " C\\u00f4te ", "extra": [1], "child_id": 42, "Date_Of_Birth": "2015-06-01"}',
        '{"child_id": "c", "parish": {"name":"North"}, "date_of_birth": false, "unreadable": "x"}',
    ]
    assert values(
        json_files.select_accepted_children(parse_child_bodies(spark, bodies))
    ) == [
        ("42", " Côte ", None),
        ("c", '{"name":"North"}', "false"),
    ]


def test_every_file_in_folder_is_accepted_or_rejected(
    spark, tmp_path, tmp_path_factory
):
    (tmp_path / "june").mkdir()
    valid_file = tmp_path / "june" / "a child.json"
    valid_file.write_text(
        '{\n"child_id": "c", "parish": "Côte", "score_month": "2024-05-01"\n}', "utf-8"
    )
    os.utime(valid_file, (86_400, 86_400))
    (tmp_path / "empty.json").touch()
    (tmp_path / "cut.json").write_text('{"child_id"')
    parsed = json_files.parse_child_files(
        json_files.read_record_folder(spark, str(tmp_path))
    )
    assert values(json_files.select_accepted(parsed), "written_at") == [
        datetime(1970, 1, 2)
    ]
    assert values(json_files.select_rejected(parsed), "body") == ["", '{"child_id"']
    expected_by_reader = {
        inputs.read_children: ("Côte", None),
        inputs.read_honorees: ("2024-05-01",),
    }
    for read_fn, expected in expected_by_reader.items():
        quarantine = str(tmp_path_factory.mktemp("quarantine"))
        assert values(read_fn(spark, str(tmp_path), quarantine=quarantine)) == [
            ("c", *expected)
        ]
        assert values(spark.read.parquet(quarantine), "file_path", "body") == [
            (f"file:{tmp_path}/cut.json", '{"child_id"'),
            (f"file:{tmp_path}/empty.json", ""),
        ]
        with pytest.raises(PySparkException, match="give a quarantine"):
            read_fn(spark, str(tmp_path)).count()


def test_rejected_event_lines_are_quarantined_or_fail_the_job(spark, tmp_path):
    (tmp_path / "events/dt=2024-03-01").mkdir(parents=True)
    malformed_lines = ["cut short", '{"payload": {"books": "none"}}']
    (tmp_path / "events/dt=2024-03-01/a.json").write_text(
        "\n".join([json.dumps(checkout("s")), *malformed_lines])
    )
    with pytest.raises(PySparkException, match="a.json"):
        inputs.read_events(spark, f"{tmp_path}/events").filter(
            "event_type = 'checkout'"
        ).count()
    assert (
        inputs.read_events(
            spark, f"{tmp_path}/events", "json", f"{tmp_path}/bad"
        ).count()
        == 1
    )
    assert values(spark.read.parquet(f"{tmp_path}/bad"), "line") == malformed_lines


def test_rejects_json_injection_into_parser_wrapper(spark):
    bodies = [
        '{"child_id":"c1"}],"x":[1',
        '{"child_id":"a"}],"items":[{"child_id":"b"}',
        '{}],"items":[{},{"child_id":"b"}',
        '{"child_id":"a"},{"_seal":1}],"x":[1',
    ]
    files = make_dataframe(
        spark, "child_files", [("a.json", WRITTEN_AT, body) for body in bodies]
    )
    for parsed in (
        json_files.parse_child_files(files),
        json_files.parse_honoree_files(files),
        json_files.parse_event_lines(files.withColumnRenamed("body", "line")),
    ):
        assert values(parsed, "reason") == ["unreadable"] * len(bodies)


def test_preserves_numeric_literals_verbatim(spark):
    numbers = ["-0", "0.12345678901234567890123", "1.50", "1E+3", "1e3", "1e999"]
    bodies = [
        f'{{"parish": "a \\"1.0\\" b\\\\", "x": [true], "child_id": {n}}}'
        for n in numbers
    ]
    parsed = parse_child_bodies(spark, [*bodies, "{1: 2}", '{"child_id": 01}'])
    assert values(json_files.select_accepted_children(parsed)) == [
        (n, 'a "1.0" b\\', None) for n in numbers
    ]


def test_event_lines_parse_identically_from_folder_and_table(spark, tmp_path):
    event = checkout("s", books=[make_book("Owl", notes="one\u2028line"), None])
    typed_event = {
        **event,
        "payload": {**event["payload"], "minutes_read": 30, "auto_checkout": False},
    }
    schema_mismatches = ['{"payload": "text"}', '{"payload": {"books": "none"}}']
    body = "\r\n".join(
        [json.dumps(typed_event, ensure_ascii=False), "", " ", *schema_mismatches, ""]
    )
    (tmp_path / "dt=2024-03-01").mkdir()
    (tmp_path / "dt=2024-03-01" / "kiosk.json").write_bytes(body.encode())
    table = make_dataframe(spark, "event_files", [("kiosk.json", "2024-03-01", body)])
    folder_lines = json_files.read_event_folder(spark.read, str(tmp_path))
    for lines in (json_files.event_lines(table), folder_lines):
        parsed = json_files.parse_event_lines(lines)
        assert_same_rows(
            json_files.accepted_events(parsed), make_events_df(spark, [event])
        )
        assert values(json_files.select_rejected(parsed), "line") == schema_mismatches


@pytest.mark.parametrize("file_format", ["json", "parquet", "orc"])
def test_date_partitioned_events_round_trip(spark, tmp_path, awkward_dir, file_format):
    events = inputs.read_events(
        spark, *inputs.SourceLocations.in_folder(awkward_dir).events
    )
    path = str(tmp_path / "events")
    events.write.partitionBy("dt").format(file_format).save(path)
    assert_same_rows(inputs.read_events(spark, path, file_format), events)


def test_branch_csv_preserves_whitespace_and_escaped_quotes(spark, tmp_path):
    text = 'branch_id,branch_name,parish,county\r\n007," Hill, ""Old"" ",,""\r\n'
    (tmp_path / "branches.csv").write_bytes(text.encode("utf-8-sig"))
    branches = inputs.read_branches(spark, str(tmp_path))
    assert values(branches) == [("007", ' Hill, "Old" ', None, None)]


@pytest.mark.parametrize(
    "text",
    [
        "branch_id,parish,branch_name,county\n1,2,3,4\n",
        "branch_id,branch_name,parish,county\n1,2\n",
    ],
)
def test_branch_csv_with_misaligned_columns_raises(spark, tmp_path, text):
    (tmp_path / "branches.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        inputs.read_branches(spark, str(tmp_path)).collect()
