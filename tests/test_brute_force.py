"""Compare iterative and bucketed operators with brute-force, single-machine implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from storyhour.operators.overlaps import find_overlapping_sessions
from storyhour.queries import audits, scores
from tests.support import make_book, checkout, run_sql, values, write_tables


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_title_clusters(data_dir: str) -> list[tuple]:
    entries = run_sql(data_dir, "titled_entries").to_pydict()
    titles = dict(zip(entries["book_key"], entries["normal_title"]))
    labels = {key: key for key in titles}
    for key_a, key_b in combinations(titles, 2):
        if labels[key_a] != labels[key_b] and is_one_edit_apart(
            titles[key_a], titles[key_b]
        ):
            min_label, max_label = sorted((labels[key_a], labels[key_b]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    return sorted((key, label, cluster_sizes[label]) for key, label in labels.items())


@pytest.mark.parametrize("season", ["awkward_dir", "sample_dir", "empty_dir"])
def test_title_clusters_match_brute_force(spark, request, season):
    data_dir = request.getfixturevalue(season)
    clusters_df = audits.title_variant_clusters(spark, data_dir)
    assert values(clusters_df) == brute_force_title_clusters(data_dir)


def test_title_clusters_with_long_chains_long_titles_and_transpositions(
    spark, tmp_path
):
    rng = random.Random(3)
    long_prefix = "the saga of " * 100
    titles = ["z" * length for length in range(1, 40)]
    titles += [
        f"{long_prefix}a",
        f"{long_prefix}b",
        f"{long_prefix}cd",
        "form",
        "from",
        "\U0001f989x",
        "\U0001f98ax",
    ]
    titles += ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(200)]
    events = [checkout("s", books=[make_book(title) for title in titles])]
    data_dir = write_tables(tmp_path, {"bronze_checkouts_raw": events})
    clusters_df = audits.title_variant_clusters(spark, data_dir)
    assert values(clusters_df) == brute_force_title_clusters(data_dir)


def brute_force_honorees(data_dir: str) -> list[tuple]:
    awards = defaultdict(list)
    candidates_by_group = defaultdict(list)
    for award in run_sql(data_dir, "dated_awards").drop_null().to_pylist():
        awards[award["child_id"]].append(award["honoree_month"])
    for row in (
        run_sql(data_dir, "age_brackets")
        .drop(["date_of_birth"])
        .drop_null()
        .to_pylist()
    ):
        candidates_by_group[
            row["score_month"], row["parish"], row["age_bracket"]
        ].append(row)

    def subtract_months(month: datetime, count: int) -> date:
        year, month_index = divmod(month.year * 12 + month.month - 1 - count, 12)
        return date(year, month_index + 1, 1)

    winners = []
    for (month, parish, bracket), rows in sorted(candidates_by_group.items()):
        start, end = subtract_months(month, 3), subtract_months(month, 1)
        eligible = [
            r
            for r in rows
            if not any(start <= day <= end for day in awards[r["child_id"]])
        ]
        if eligible:
            winner = min(
                eligible, key=lambda row: (-row["total_score"], row["child_id"])
            )
            awards[winner["child_id"]].append(month.date())
            ineligible_count = len(rows) - len(eligible)
            winners.append(
                (
                    parish,
                    bracket,
                    month,
                    winner["child_id"],
                    winner["total_score"],
                    ineligible_count,
                )
            )
    return sorted(winners)


@pytest.mark.parametrize("season", ["awkward_dir", "sample_dir", "empty_dir"])
def test_honoree_backfill_matches_brute_force(spark, request, season):
    data_dir = request.getfixturevalue(season)
    assert values(scores.honoree_backfill(spark, data_dir)) == brute_force_honorees(
        data_dir
    )


def test_overlaps_match_brute_force_for_durations_from_microseconds_to_decades(spark):
    rng = random.Random(5)
    epoch = datetime(1970, 1, 1)
    sessions = []
    for i in range(300):
        start = epoch + rng.randint(-1, 1) * timedelta(
            microseconds=2 ** rng.randrange(48)
        )
        duration = timedelta(microseconds=2 ** rng.randrange(50) - rng.randrange(2))
        sessions.append((f"s{i:03}", "c", "b", start, start + duration))
    expected = [
        (a[0], b[0], overlap.total_seconds())
        for a, b in combinations(sessions, 2)
        if (overlap := min(a[4], b[4]) - max(a[3], b[3])) > timedelta(0)
    ]
    schema = """session_id string, child_id string, branch_id string,
        checked_in_at timestamp_ntz, checked_out_at timestamp_ntz"""
    pairs_df = find_overlapping_sessions(spark.createDataFrame(sessions, schema))
    assert values(pairs_df, "session_a", "session_b", "overlap_seconds") == expected


def test_overlaps_avoid_quadratic_self_join_on_skewed_child_id(spark):
    sessions_df = spark.range(200_000).selectExpr(
        "string(id) AS session_id",
        "'c' AS child_id",
        "'b' AS branch_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 1 MINUTE AS checked_in_at",
        "checked_in_at + INTERVAL 61 SECOND AS checked_out_at",
    )
    overlap_counts_df = (
        find_overlapping_sessions(sessions_df).groupBy("overlap_seconds").count()
    )
    assert values(overlap_counts_df) == [(1, 199_999)]
