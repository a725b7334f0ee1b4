"""Near-duplicate detection using exact, tiled comparison of SimHash fingerprints.

Fingerprints are deduplicated, then packed into *tiles* that share a popcount (number of set bits).
Each tile pair is compared exhaustively using NumPy's XOR and bit count. Tiles whose popcounts
differ by more than the Hamming radius cannot contain a match, so they are never joined.

Popcount filtering alone prunes only about 40% of pairs, so tiles are built within *zones*: buckets
of fingerprints that agree on a subset of bits. Zones overlap so that every pair within the radius
shares one, and the zone count grows with the corpus. Their number and size do not affect matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, explode, expr, lit
from xxhash import xxh64_intdigest

from storyhour.llm.batches import map_values
from storyhour.llm.documents import deduplicate_documents, document_key, unpack_rows
from storyhour.operators.components import connected_components
from storyhour.operators.relational import join_lookup
from storyhour.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# Tile rows compared per batch, kept small so the result fits in the CPU cache.
_COMPARISON_BATCH_ROWS = 64


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. Text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint zero.
    """

    def compute_simhash(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        shifted = [
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_values(text.cast("binary"), "bigint", compute_simhash)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the minimum
    id in the connected component. Each row is fingerprinted independently and returned once, even
    if its id is null or duplicated. A component's id is null only if all of its rows have null ids.
    """
    fingerprints, members = _cluster_fingerprints(docs, shingle_words, radius)
    groups = join_lookup(
        members.drop("key"), _select_representatives(members), ["root"]
    )
    labels = groups.select("fingerprint", col("key.doc_id").alias("component_id"))
    return join_lookup(
        fingerprints.select("key.doc_id", "fingerprint"), labels, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the lowest-id row, unchanged, from each ``find_near_duplicate_groups`` group.

    Duplicate rows are kept once. Null and blank texts count as duplicates of each other.
    """
    _, members = _cluster_fingerprints(docs, shingle_words, radius)
    return unpack_rows(
        deduplicate_documents(docs).join(
            _select_representatives(members), "key", "left_semi"
        )
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 2048, zone_size: int = 16384
) -> DataFrame:
    """Build edges connecting all distinct ``fingerprint`` values within the Hamming radius.

    Each tile pair emits a spanning forest instead of every matching pair. ``tile_size`` and
    ``zone_size`` are target averages that only affect how the work is partitioned.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"the radius must be from 0 to {BITS // 4 - 1} bits")
    zone_bits = math.ceil(math.log2(max(fingerprints.count() / zone_size, 1)))
    tiles = materialize(
        _build_tiles(fingerprints, build_zone_masks(radius, zone_bits), tile_size),
        "tiles",
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(edges)), names=["one", "other"])

    return find_candidate_tile_pairs(tiles, radius).mapInArrow(
        compare_tiles, "one bigint, other bigint"
    )


def build_zone_masks(radius: int, zone_bits: int) -> list[int]:
    """Build masks of at least ``zone_bits`` bits so that any pair within ``radius`` agrees on one.

    By the pigeonhole principle, such a pair matches on at least n of ``radius + n`` disjoint blocks.
    """
    blocks_per_mask = next(
        n for n in count(1) if n * (BITS // (radius + n)) >= zone_bits
    )
    block_mask = (1 << math.ceil(zone_bits / blocks_per_mask)) - 1
    stride = BITS // (radius + blocks_per_mask)
    blocks = [
        block_mask << (index * stride) for index in range(radius + blocks_per_mask)
    ]
    masks = sorted({sum(subset) for subset in combinations(blocks, blocks_per_mask)})
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs in each zone whose popcounts differ by at most ``radius``."""
    probe_tiles = tiles.selectExpr(
        "*", f"explode(sequence(0, {radius:d})) AS gap"
    ).selectExpr(
        "zone",
        "ones + gap AS ones",
        "explode(sequence(if(gap = 0, part, 0), parts - 1)) AS part",
        "tile AS visitor",
    )
    return probe_tiles.join(tiles, ["zone", "ones", "part"]).select("visitor", "tile")


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles by zone and popcount, splitting large zones into ``parts``."""
    bucketed = fingerprints.select(
        "fingerprint", explode(lit(masks)).alias("mask")
    ).selectExpr(
        "fingerprint",
        "xxhash64(mask, fingerprint & mask) zone",
        "bit_count(fingerprint) ones",
    )
    oversized_zones = (
        bucketed.groupBy("zone", "ones")
        .count()
        .filter(col("count") > tile_size)
        .groupBy("zone")
        .agg(ceil(F.max("count") / tile_size).alias("parts"))
    )
    return (
        join_lookup(bucketed, oversized_zones, ["zone"])
        .fillna({"parts": 1})
        .groupBy(
            "zone", "ones", "parts", expr("pmod(xxhash64(fingerprint), parts) AS part")
        )
        .agg(collect_list("fingerprint").alias("tile"))
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles as a (2, n) fingerprint array."""
    rows = left.view(np.uint64)[:, None]
    columns = right.view(np.uint64)
    within_radius = [
        np.bitwise_count(rows[start : start + _COMPARISON_BATCH_ROWS] ^ columns)
        <= radius
        for start in range(0, len(rows), _COMPARISON_BATCH_ROWS)
    ]
    left_indices, right_indices = np.divmod(
        np.flatnonzero(np.vstack(within_radius)), len(right)
    )
    nodes = np.concatenate([left, right])
    roots = nodes[
        _find_component_roots(left_indices, right_indices + len(left), len(nodes))
    ]
    return np.stack([nodes, roots])[:, nodes != roots]


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and path halving."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct ones with their minimum key and component ``root``."""
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint_col), "fingerprints"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct"
    )
    roots = connected_components(build_fingerprint_edges(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    members = distinct.join(roots, "fingerprint", "left")
    return fingerprints, members.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("key").alias("key"))
