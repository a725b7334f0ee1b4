"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from storyhour.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_dataframe,
    generate_text,
    count_whole_row_shuffles,
    with_conflicting_columns,
)
from tests.support import values

WORD_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_near_pairs(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & WORD_MASK).bit_count() <= radius
    ]


def generate_fingerprint_chains(rng, distances):
    """Yield chains of signed fingerprints, drawing each step's Hamming distance from `distances`."""
    for fingerprint in (0, WORD_MASK, *(rng.getrandbits(64) for _ in range(60))):
        for _ in range(8):
            yield fingerprint - (fingerprint >> 63 << 64)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice(distances))
            )


def test_groups_match_brute_force_reference(spark, tmp_path):
    originals = [generate_text(seed, 400) for seed in range(25)]
    edited = [
        f"{text} {generate_text(n, 2 * n)}" for text in originals[:10] for n in range(7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        *originals,
        originals[-1].upper(),
        generate_text(99, 30_000),
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    components = connected_components(fingerprints, find_near_pairs(fingerprints, 4))
    result_df = queries.simhash_groups(
        spark, write_data_folder(tmp_path, "documents", enumerate(texts))
    )
    assert values(result_df) == [
        (n, f"{fingerprints[n]:016x}", min(components[n])) for n in fingerprints
    ]
    assert len(set(components.values())) < len(set(fingerprints.values())) - 10


@pytest.mark.parametrize(
    "radius, tile_size, zone_size",
    [(4, 2048, 16384), (4, 8, 16384), (4, 2, 20), (3, 4, 0.001), (0, 9, 9)],
)
def test_components_are_independent_of_tile_and_zone_size(
    spark, radius, tile_size, zone_size
):
    fingerprints = {
        value: value
        for value in generate_fingerprint_chains(
            random.Random(1), [1, radius, radius + 1]
        )
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, radius, tile_size, zone_size
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_pairs(fingerprints, radius)
    )


@pytest.mark.parametrize("zone_bits", [0, 1, 12, 13, 24, 32])
def test_four_bit_flips_leave_at_least_one_zone_unchanged(zone_bits):
    masks = [mask & WORD_MASK for mask in simhash.build_zone_masks(4, zone_bits)]
    assert min(mask.bit_count() for mask in masks) >= zone_bits
    rng = random.Random(zone_bits)
    for _ in range(2000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)


def test_candidate_tile_pairs_have_popcounts_within_radius(spark):
    tiles_df = spark.range(12).selectExpr(
        "0 zone", "id ones", "1 parts", "0 part", "array(id) tile"
    )
    pairs_df = simhash.find_candidate_tile_pairs(tiles_df, 4).selectExpr(
        "visitor[0] AS one", "tile[0] AS other"
    )
    assert values(pairs_df) == [
        (a, b) for a in range(12) for b in range(a, min(a + 5, 12))
    ]


def test_edge_count_is_linear_for_dense_component(spark):
    fingerprints = [(1 << i | 1 << j,) for i, j in combinations(range(60), 2)]
    edges_df = simhash.build_fingerprint_edges(
        spark.createDataFrame(fingerprints, "fingerprint bigint"), 4
    )
    assert len(fingerprints) - 1 <= edges_df.count() <= 2 * len(fingerprints)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 600) for seed in range(3))
    rows = [
        (7, text_a),
        (3, f"{text_a} x"),
        (3, f"{text_a} x"),
        (None, text_a),
        (7, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", [*rows, (9, None), (8, "")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, text_c), (3, f"{text_a} x"), (7, text_b), (8, "")]
    assert values(deduplicated_df, "doc_id", "text", "key") == [
        (*row, "mine") for row in expected
    ]
    labels = values(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert labels == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (7, 3),
        (7, 7),
        (8, 8),
        (9, 8),
    ]


def test_drop_near_duplicates_shuffles_text_once(spark):
    docs_df = make_dataframe(spark, "documents", enumerate(EDGE_CASE_TEXTS))
    assert count_whole_row_shuffles(simhash.drop_near_duplicates(docs_df)) == 1
