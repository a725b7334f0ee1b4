"""Approximate aggregates from bounded-size sketches, which can be stored and merged later."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx, xxhash64

from storyhour.functions.dates import format_month

READER_SKETCH_SCHEMA = (
    "branch_id string, partition_dt string, sessions bigint, readers binary"
)


def reader_summaries(sessions: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of the readers for each branch and day.

    It has at most 2 ** precision one-byte registers. The default has a standard error of 1.2%.
    """
    return (
        sessions.filter("child_id IS NOT NULL")
        .groupBy("branch_id", "partition_dt")
        .agg(
            expr("count(*) AS sessions"),
            # Hash the ids first because the sketch ignores empty strings, which are valid ids.
            hll_sketch_agg(xxhash64("child_id"), precision).alias("readers"),
        )
    )


def approx_unique_readers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readers from ``reader_summaries`` by branch, month, both, and overall."""
    monthly = sketches.groupBy(
        "branch_id", format_month("partition_dt").alias("month")
    ).agg(expr("sum(sessions) AS sessions"), expr("hll_union_agg(readers) AS readers"))
    cubed = monthly.cube("branch_id", "month").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'branch_month', 'branch', 'month', 'all') AS level"
        ),
        expr("sum(sessions) AS sessions"),
        expr("hll_sketch_estimate(hll_union_agg(readers)) AS approx_readers"),
    )
    return cubed.selectExpr("level", "* EXCEPT (level)")


def approx_minutes_quantiles(
    sessions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate session length quantiles per branch and month, showing tails that a mean would hide.

    Each quantile is an observed session length, whose rank is off by at most ``rank_error``.
    """
    accuracy = math.ceil(1 / rank_error)
    stats = (
        sessions.filter("minutes_read IS NOT NULL")
        .groupBy("branch_id", format_month("partition_dt").alias("month"))
        .agg(
            expr("count(*) AS sessions"),
            expr("min(minutes_read) AS min_minutes"),
            percentile_approx("minutes_read", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
            expr("max(minutes_read) AS max_minutes"),
        )
    )
    return stats.selectExpr(
        "* EXCEPT (quantiles, max_minutes)",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
        "max_minutes",
    )


def book_summaries(
    session_books: DataFrame, max_items_tracked: int = 3000
) -> DataFrame:
    """Build a frequent-items sketch of the books logged in each month.

    It tracks about ``max_items_tracked`` titles regardless of cardinality, and a count is off by
    at most 2.7 / ``max_items_tracked`` of the month's entries.
    """
    return session_books.groupBy(format_month("partition_dt").alias("month")).agg(
        expr("count(*) AS month_entries"),
        expr(f"approx_top_k_accumulate(book_key, {max_items_tracked:d}) AS books"),
    )


def merge_book_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the ``book_summaries`` of separate loads into one sketch per month."""
    return sketches.groupBy("month").agg(
        expr("sum(month_entries) AS month_entries"),
        expr("approx_top_k_combine(books) AS books"),
    )


def approx_popular_books(sketches: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Estimate which books have at least ``min_share`` of a month's entries in ``book_summaries``."""
    # The sketch overestimates, so request twice as many books as can actually have that share.
    top_k = math.ceil(2 / min_share)
    return (
        sketches.selectExpr(
            "*", f"inline(approx_top_k_estimate(books, {top_k})) AS (key, entries)"
        )
        .filter(f"entries >= {min_share!r} * month_entries")
        .selectExpr(
            "month", "key AS book_key", "month_entries", "entries AS approx_entries"
        )
    )
