"""Test bit-sliced vector search against brute-force inner product search."""

from __future__ import annotations

import math
import random

import pytest

from storyhour.llm import bit_sliced, queries
from tests.llm.support import (
    write_data_folder,
    make_dataframe,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values


def reference_top_k(vectors, query_vectors, k):
    for query_id, query in sorted(query_vectors):
        scored = [
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1]))
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def test_nearest_vectors_match_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", queries.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "spread, block_rows", [(0, 64), (1, 7), (40, 65), (10**8, 8192)]
)
def test_search_handles_ties_and_large_values_across_blocks(spark, spread, block_rows):
    rng = random.Random(spread)
    ids = rng.sample(range(-500, 500), 300)
    vectors = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(6)]) for vec_id in ids
    ]
    vectors_df = spark.createDataFrame(
        vectors, "vec_id bigint, vector array<bigint>"
    ).repartition(2)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    result_df = bit_sliced.search(
        bit_sliced.build_index(vectors_df, block_rows), queries_df, 9, block_queries=11
    )
    assert values(result_df) == list(reference_top_k(vectors, queries_df.collect(), 9))


def test_search_handles_edge_cases_and_skips_invalid_vectors(spark, tmp_path):
    valid_rows = [
        (0, [1.0, -1.0]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (20, [0.0, 0.0, 2.0]),
        (40, []),
    ]
    valid_rows += [(3, [2.0**30, 1.0, -1.0]), (-20, [-1 / 128, 1 / 128])]
    invalid_rows = [
        (60, None),
        (80, [1.0, None]),
        (5, [math.nan]),
        (100, [-math.inf]),
        (None, [1.0]),
    ]
    data_dir = write_data_folder(tmp_path, "embeddings", valid_rows + invalid_rows)
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = reference_top_k(
        vectors, [row for row in vectors if row[0] % 20 == 0], 20
    )
    assert values(queries.nearest_vectors(spark, data_dir)) == list(expected)


def test_search_deduplicates_queries_and_clamps_scores_to_int64(spark):
    rows = [(0, [1e38]), (0, [1e38]), (1, [1e38]), (2, [-1e38])]
    vectors_df = bit_sliced.quantize(
        with_conflicting_columns(make_dataframe(spark, "embeddings", rows))
    )
    result_df = bit_sliced.search(
        bit_sliced.build_index(vectors_df), vectors_df.filter("vec_id = 0"), 5
    )
    assert values(result_df) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
