"""Command-line interface with one subcommand per type of scheduled job."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from storyhour import queries
from storyhour.operators.quality import check_source_freshness
from storyhour.plans import daily_build, validation
from storyhour.plans.intake import Intake, files_to_leaderboard
from storyhour.plans.relations import Relations
from storyhour.plans.warehouse import Databases, Warehouse
from storyhour.session import create_session
from storyhour.sources.inputs import Location, SourceLocations, WaitingFiles
from storyhour.streaming import books, events, leaderboard, sessions

# Maps each streaming job to its class and the ``Relations`` attributes it takes as static inputs.
STREAMS = {
    "ingest": (events.EventIngest, ()),
    "dedup": (events.EventDedup, ()),
    "bronze-health": (events.BronzeHealth, ()),
    "sessions": (sessions.FactSessions, ()),
    "visits": (sessions.VisitPairing, ()),
    "books": (books.BookTables, ()),
    "branch-daily": (sessions.BranchDaily, ("dim_branches",)),
    "anomalies": (sessions.AnomalyFlags, ("dim_branches", "as_of")),
    "leaderboard": (leaderboard.LiveLeaderboard, ("children", "honorees")),
}
MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if a check or quality gate failed, else 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("storyhour").setLevel(logging.INFO)
    passed = options.run(
        spark or create_session(f"storyhour-{options.command}"), options
    )
    return 0 if passed else 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find public ``storyhour.queries`` functions that take ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build and publish the silver and gold tables."""
    locations = (_resolve_sources(options), options.silver, options.gold)
    settings = (
        options.as_of,
        options.run_id,
        _create_warehouse(spark, options).databases,
    )
    _show(daily_build.run_daily_build(spark, *locations, *settings))
    return True


def _gated_build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build tables one at a time, skipping those downstream of a table that fails its checks."""
    relations = _create_relations(spark, options)
    warehouse = _create_warehouse(spark, options)
    return _report_results(
        validation.run_gated_build(relations, warehouse, options.allowed_pct),
        "status = 'passed'",
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run all data quality checks on the published tables."""
    published = daily_build.load_published_relations(
        _create_relations(spark, options), _create_warehouse(spark, options)
    )
    return _report_results(validation.quality_suite(published), "passed")


def _freshness(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check the freshness of the raw events."""
    freshness_df = check_source_freshness(
        _create_relations(spark, options).events, "dt", options.as_of
    )
    return _report_results(freshness_df, "status != 'error'")


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a Spark SQL statement against the published tables and views."""
    published = daily_build.load_published_relations(
        _create_relations(spark, options), _create_warehouse(spark, options)
    )
    daily_build.register_temp_views(published)
    _write_or_show(spark.sql(options.statement), options.output)
    return True


def _intake(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest pending JSON files from the input directories and rebuild the leaderboard."""
    pending_files = WaitingFiles.from_folders(
        spark, options.event_files, options.child_files, options.honoree_files
    )
    ingestion = Intake(spark, options.store)
    files_to_leaderboard(
        _create_relations(spark, options),
        pending_files,
        ingestion,
        _create_warehouse(spark, options),
    )
    return True


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job that updates tables as files arrive in the events directory."""
    job_class, static_inputs = STREAMS[options.job]
    relations = _create_relations(spark, options)
    source = relations.sources.events
    if source.quarantine:
        source = source._replace(
            quarantine=f"{options.quarantine}/{options.job}-stream"
        )
    job = job_class(
        spark, options.store, *[getattr(relations, name) for name in static_inputs]
    )
    events.run_event_stream(job, source, options.every, options.max_batch_bytes)
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a predefined query."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data), options.output
    )
    return True


def _resolve_sources(options: argparse.Namespace) -> SourceLocations:
    source_args = {
        source.name: getattr(options, source.name) for source in fields(SourceLocations)
    }
    overrides = {
        name: Location(
            *path_and_format,
            options.quarantine and f"{options.quarantine}/rejected_{name}",
        )
        for name, path_and_format in source_args.items()
        if path_and_format
    }
    return replace(SourceLocations.in_folder(options.data), **overrides)


def _create_relations(spark: SparkSession, options: argparse.Namespace) -> Relations:
    return Relations(spark, _resolve_sources(options), options.as_of)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    databases = options.databases and Databases(*options.databases)
    return Warehouse(spark, options.silver, options.gold, databases)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _report_results(results_df: DataFrame, pass_condition: str) -> bool:
    """Show a summary with one row per check or table, and return True if no row fails."""
    summary_df = results_df.sparkSession.createDataFrame(
        results_df.collect(), results_df.schema
    )
    _show(summary_df)
    return summary_df.filter(f"NOT ({pass_condition})").isEmpty()


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", default=".", help="the folder of Parquet input tables"
    )
    sources_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    for source in fields(SourceLocations):
        sources_parser.add_argument(
            f"--{source.name}",
            nargs=2,
            metavar=("PATH", "FORMAT"),
            help=f"read the {source.name} from here instead",
        )
    sources_parser.add_argument(
        "--quarantine", help="a folder for unreadable JSON (default: stop at it)"
    )
    sources_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the wall-clock time that reports are made for (default: now)",
    )
    layers_parser = argparse.ArgumentParser(add_help=False, parents=[sources_parser])
    layers_parser.add_argument(
        "--silver", required=True, help="the location of the star schema"
    )
    layers_parser.add_argument(
        "--gold", required=True, help="the location of scores and rankings"
    )
    layers_parser.add_argument(
        "--databases",
        nargs=2,
        metavar=("SILVER", "GOLD"),
        help="list the published tables in these databases of Spark's catalog",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )

    parser = argparse.ArgumentParser(prog="storyhour", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    build_parser = add_command("build", _build, layers_parser)
    build_parser.add_argument(
        "--run-id", help="give a stopped run's id again to resume it"
    )
    gated_parser = add_command("gated-build", _gated_build, layers_parser)
    gated_parser.add_argument(
        "--allowed-pct", type=float, default=0, help="failures allowed per 100 rows"
    )
    add_command("check", _check, layers_parser)
    add_command("freshness", _freshness, sources_parser)
    add_command("sql", _sql, layers_parser, output_parser).add_argument("statement")

    intake_parser = add_command("intake", _intake, layers_parser)
    intake_parser.add_argument(
        "--store", required=True, help="the folder that files are taken into"
    )
    for entity in ("event", "child", "honoree"):
        intake_parser.add_argument(
            f"--{entity}-files", required=True, help=f"the waiting {entity} files"
        )

    stream_parser = add_command("stream", _stream, sources_parser)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--store", required=True, help="the folder for its tables and progress"
    )
    stream_parser.add_argument(
        "--every", help="e.g. '5 minutes' (default: stop when caught up)"
    )
    stream_parser.add_argument(
        "--max-batch-bytes", type=int, help="the most input to take in one batch"
    )

    query_parser = add_command("query", _query, data_parser, output_parser)
    descriptions = {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in discover_queries().items()
    }
    query_parser.add_argument("name", choices=sorted(descriptions), metavar="NAME")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {descriptions[name]}" for name in sorted(descriptions)
    )
    return parser
