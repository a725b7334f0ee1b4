"""Test apportionment against sequential Sainte-Lague, and source mixes against their targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storyhour.llm import mixing, queries
from storyhour.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    count_whole_row_shuffles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

SOURCES = ["B", "a", "hot", "é", None]
WEIGHTS = dict(zip(SOURCES, [5, 2, 1, 5, 2]))
_RNG = random.Random(1)
ROWS = [
    (
        doc_id,
        generate_text(doc_id, _RNG.randint(0, 120)),
        "xx",
        _RNG.choices(SOURCES, [1, 6, 9, 3, 5])[0],
    )
    for doc_id in range(600)
]
SIZES = {
    source: sum(len(row[1].split()) for row in ROWS if row[3] == source)
    for source in SOURCES
}


@pytest.fixture(scope="module")
def mix(spark):
    return queries.plan_default_mix(make_dataframe(spark, "documents", ROWS))


def allocate_sainte_lague(votes, seats):
    seat_counts = [0] * len(votes)
    for _ in range(seats):
        party = max(
            range(len(votes)),
            key=lambda i: Fraction(votes[i]) / (2 * seat_counts[i] + 1),
        )
        seat_counts[party] += 1
        yield party


def redistribute_budget(budget, weights, caps):
    capped = set()
    while True:
        remaining_budget = budget - sum(caps[i] for i in capped)
        uncapped_weight = (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        targets = [
            caps[i] if i in capped else remaining_budget * weight / uncapped_weight
            for i, weight in enumerate(weights)
        ]
        if all(target <= cap for target, cap in zip(targets, caps)):
            return targets
        capped |= {i for i, cap in enumerate(caps) if targets[i] > cap}


def default_targets():
    budget = Fraction(3, 2) * sum(SIZES.values())
    return redistribute_budget(
        budget, list(WEIGHTS.values()), [2 * size for size in SIZES.values()]
    )


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=6).filter(any), st.integers(0, 80)
)
def test_apportionment_matches_sequential_sainte_lague(votes, seats):
    expected = Counter(allocate_sainte_lague(votes, seats))
    seat_counts = mixing.apportion_sainte_lague(list(map(Fraction, votes)), seats)
    assert seat_counts == [expected[party] for party in range(len(votes))]


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50)), min_size=1),
    st.integers(0, 300),
)
def test_capped_budget_matches_iterative_redistribution(sources, budget):
    weights, caps = zip(*sources)
    expected = redistribute_budget(Fraction(budget), weights, caps)
    assert mixing.allocate_capped_budget(Fraction(budget), weights, caps) == expected


def test_each_source_is_within_one_block_of_target(mix):
    targets = dict(zip(SOURCES, default_targets()))
    sampled_words = Counter()
    assert (
        any(targets[s] == 2 * SIZES[s] for s in SOURCES)
        and targets["hot"] < SIZES["hot"]
    )
    for row in mix.documents.collect():
        _, text, _, source = ROWS[row.doc_id]
        assert row[1:4] == (len(text.split()), SIZES[source], float(targets[source]))
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= mix.block_words
        for source in SOURCES
    )


def test_shard_quotas_follow_allocation_order_and_are_filled(mix):
    targets = default_targets()
    order = list(allocate_sainte_lague(targets, round(sum(targets) / mix.block_words)))
    expected = Counter(
        (shard, SOURCES[source_index])
        for shard in range(64)
        for source_index in order[
            len(order) * shard // 64 : len(order) * (shard + 1) // 64
        ]
    )
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == expected
    sampled_words = Counter()
    for row in mix.selection.collect():
        sampled_words[row.shard, ROWS[row.doc_id][3]] += row.taken
    assert set(sampled_words) <= set(expected)
    assert all(
        abs(sampled_words[key] - blocks * mix.block_words) <= 140
        for key, blocks in expected.items()
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    docs_df = make_dataframe(spark, "documents", ROWS[::-1]).repartition(5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            mixing.plan_mix(docs_df, WEIGHTS, 1.5).documents, mix.documents
        )
    assert values(mixing.plan_mix(docs_df, WEIGHTS, 1.5, seed=1).documents) != values(
        mix.documents
    )


def test_apply_mix_keeps_documents_intact_and_approximates_targets(spark, mix):
    docs_df = with_conflicting_columns(make_dataframe(spark, "documents", ROWS))
    mixed_df = mixing.apply_mix(docs_df, mix)
    word_counts = Counter()
    assert mixed_df.columns == docs_df.columns
    for row in mixed_df.collect():
        assert row[:4] == ROWS[row.doc_id]
        word_counts[row.source] += len(row.text.split())
    for source, target in zip(SOURCES, default_targets()):
        assert abs(word_counts[source] - target) <= 60 + mix.block_words


def test_apply_mix_shuffles_text_once(spark, mix):
    assert (
        count_whole_row_shuffles(
            mixing.apply_mix(make_dataframe(spark, "documents", ROWS), mix)
        )
        == 1
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = make_dataframe(
        spark, "documents", [(1, "x y", None, "a")] * 30_000 + [(2, "z z", None, "a")]
    )
    mix_plan = mixing.plan_mix(docs_df, {"a": 1}, total_share=2, block_words=2)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = mixing.apply_mix(docs_df, mix_plan)
        copies_per_partition = Counter(
            mixed_df.selectExpr("doc_id", "spark_partition_id()").collect()
        )
    assert Counter(doc_id for doc_id, _ in copies_per_partition.elements()) == {
        1: 60_000,
        2: 2,
    }
    assert max(copies_per_partition.values()) <= 20_000


def test_mix_handles_edge_cases_and_duplicate_rows(spark):
    rows = [
        *((None, text, None, "a") for text in EDGE_CASE_TEXTS),
        *[(1, "x y", None, "a")] * 3,
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(
            spark, "documents", [*rows, (2, None, None, "b"), (3, "z", None, "c")]
        )
    )
    mix_plan = mixing.plan_mix(docs_df, {"a": 1, "b": 1}, total_share=5)
    sizes = [0, 0, 0, 1, 1, 2, 4, 4, 5, 9]
    expected = [
        *((None, size, 2 * size) for size in sizes),
        *[(1, 2, 4)] * 3,
        (2, 0, 0),
        (3, 1, 0),
    ]
    assert values(mix_plan.documents, "doc_id", "size", "taken") == expected
    assert (
        values(mixing.apply_mix(docs_df, mix_plan), "doc_id") == [None] * 14 + [1] * 6
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="sources"):
        mixing.plan_mix(make_dataframe(spark, "documents", ROWS), WEIGHTS)
