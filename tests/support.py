"""Helpers for building small test inputs and for comparing and inspecting results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from storyhour.plans.relations import Relations
from storyhour.queries.sql import statement


def _text_fields(names: str) -> list[pa.Field]:
    return [pa.field(name, pa.string()) for name in names.split()]


_BOOKS = pa.list_(pa.struct(_text_fields("book_title book_genre notes")))
_PAYLOAD = _text_fields(
    "session_id child_id branch_id librarian_id checked_in_at checked_out_at minutes_read"
    " auto_checkout client_id parish date_of_birth"
)
_RECORD_FILES = pa.schema(
    [
        ("file_path", pa.string()),
        ("written_at", pa.timestamp("us")),
        ("body", pa.string()),
    ]
)
INPUT_SCHEMAS = {
    "bronze_checkouts_raw": pa.schema(
        [
            ("event_type", pa.string()),
            (
                "envelope",
                pa.struct(_text_fields("event_id source_system schema_version")),
            ),
            ("payload", pa.struct([*_PAYLOAD, ("books", _BOOKS)])),
            ("dt", pa.string()),
        ]
    ),
    "children_dim": pa.schema(_text_fields("child_id parish date_of_birth")),
    "monthly_honorees": pa.schema(_text_fields("child_id score_month")),
    "dim_branches": pa.schema(_text_fields("branch_id branch_name parish county")),
    "event_files": pa.schema(_text_fields("file_path dt body")),
    "child_files": _RECORD_FILES,
    "honoree_files": _RECORD_FILES,
}


def make_book(
    title: str | None, genre: str | None = None, notes: str | None = None
) -> dict:
    """Build an entry for an event's ``books`` array."""
    return {"book_title": title, "book_genre": genre, "notes": notes}


def checkout(
    session_id: str | None, day: str = "2024-03-01", end: str = "10:30", **fields
) -> dict:
    """Build a valid checkout event from 10:00 to ``end``. ``fields`` override its defaults."""
    event = {
        "event_type": "checkout",
        "envelope": {
            "event_id": f"e-{session_id}",
            "source_system": "kiosk",
            "schema_version": "1.1",
        },
        "payload": {
            "session_id": session_id,
            "child_id": "c1",
            "branch_id": "b1",
            "librarian_id": "l1",
            "checked_in_at": f"{day}T10:00:00Z",
            "checked_out_at": f"{day}T{end}:00Z",
            "minutes_read": "30",
            "auto_checkout": "false",
            "client_id": "k1",
            "parish": "North",
            "date_of_birth": "2015-06-01",
            "books": None,
        },
        "dt": day,
    }
    for name, value in fields.items():
        [parent] = [
            struct
            for struct in (event, event["envelope"], event["payload"])
            if name in struct
        ]
        parent[name] = value
    return event


def checkin(session_id: str | None, day: str = "2024-03-01", **fields) -> dict:
    """Build a check-in event for a session."""
    defaults = {
        "event_type": "checkin",
        "event_id": f"in-{session_id}",
        "checked_out_at": None,
    }
    return checkout(session_id, day, **{**defaults, "minutes_read": None, **fields})


def make_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow input table from dictionaries or from tuples in column order."""
    schema = INPUT_SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_events_df(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of raw events."""
    return make_dataframe(spark, "bronze_checkouts_raw", events)


def make_relations(
    spark: SparkSession, events=(), children=(), honorees=(), branches=(), as_of=None
) -> Relations:
    """Build ``Relations`` from in-memory source rows."""
    return Relations(
        spark,
        as_of=as_of or datetime(2024, 3, 30, 12),
        events=make_events_df(spark, events),
        children=make_dataframe(spark, "children_dim", children),
        honorees=make_dataframe(spark, "monthly_honorees", honorees),
        dim_branches=make_dataframe(spark, "dim_branches", branches),
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a named SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement(query_name)))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows sorted nulls first: scalars if one column is named, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match exactly, counting duplicates and ignoring row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_counts, expected_counts = (
        Counter(map(repr, table.to_pylist())) for table in tables
    )
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (extra[:3], missing[:3]) == ([], [])


def list_data_files(table_dir: Path | str) -> dict[str, set[str]]:
    """Map each partition value to its Parquet file names. Every write generates new names."""
    return {
        partition.name.partition("=")[2]: {
            file.name for file in partition.glob("*.parquet")
        }
        for partition in Path(table_dir).glob("*=*")
    }


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class InjectedFailure(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    monkeypatch, target: object, name: str, after_calls: int = 0
) -> None:
    """Patch a function to raise ``InjectedFailure`` once, after ``after_calls`` calls."""
    original, calls = getattr(target, name), []

    def fail_once(*args, **kwargs):
        calls.append(name)
        if len(calls) == after_calls + 1:
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_once)
