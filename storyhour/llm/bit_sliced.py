"""Exact top-k search by integer inner product over a bit-sliced index.

The method is from Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). Each index
block stores one bitmap over its rows for each bit of each dimension. A query sums shifted slices
with AND, OR and XOR, 64 rows per operation, producing the bit slices of all scores. The top rows
are then selected by scanning from the most significant slice down, with ties at the cutoff broken
by id.

Query blocks are cross joined with index blocks, and each pair emits only its top k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    transform,
    xxhash64,
)

from storyhour.llm.batches import Record, map_records, records
from storyhour.operators.relational import top_n_per_group
from storyhour.session import get_shuffle_partitions
from storyhour.sources.scratch import materialize

# Maximum absolute value of a quantized component, so that the difference of two fits in a long.
MAX_MAGNITUDE = 2**61

_INDEX_BLOCK_SCHEMA = "ids binary, lows binary, slices binary"
_QUERY_BLOCK_SCHEMA = "query_ids binary, versions binary, weights binary"
_HIT_SCHEMA = "query_id bigint, version bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 48
# Words per bitmap to add at once, across all queries. Larger batches overflow the CPU cache.
_WORD_BATCH_SIZE = 512
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings_df: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    Components are clamped to +/- ``MAX_MAGNITUDE``.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    low = lit(-float(MAX_MAGNITUDE))
    high = lit(float(MAX_MAGNITUDE))
    vector = transform(
        "embedding",
        lambda x: floor(least(greatest(x.cast("double") * scale, low), high)),
    )
    valid_df = embeddings_df.filter(isnotnull("vec_id") & is_finite)
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def build_index(vectors_df: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a bit-sliced index from ``quantize`` output, with one row per block and no shuffle."""

    def build_index_blocks(rows: Iterator[Record]) -> Iterator[Record]:
        while block := sorted(islice(rows, block_rows), key=itemgetter("vec_id")):
            matrix = _to_matrix(block)
            min_values = matrix.min(axis=0)
            deltas = (matrix - min_values).T
            bit_width = max(int(deltas.max()).bit_length(), 1)
            slices = np.stack(
                [_pack_bitmaps(deltas >> bit & 1) for bit in range(bit_width)]
            )
            ids = _to_int64_bytes(block, "vec_id")
            yield {"ids": ids, "lows": min_values.tobytes(), "slices": slices.tobytes()}

    return map_records(
        vectors_df.select("vec_id", "vector"), _INDEX_BLOCK_SCHEMA, build_index_blocks
    )


def search(
    index_df: DataFrame, queries_df: DataFrame, k: int, block_queries: int = 1024
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``index_df`` is scanned twice, so materialize it first. Queries are rows from ``quantize`` and
    are deduplicated. Rows with the query's own id are excluded, and ties are broken by lowest id.
    Shorter vectors are treated as zero-padded. Scores are clamped to the range of a long.
    """

    def build_query_blocks(rows: Iterator[Record]) -> Iterator[Record]:
        while block := list(islice(rows, block_queries)):
            ids = _to_int64_bytes(block, "vec_id")
            versions = _to_int64_bytes(block, "version")
            yield {
                "query_ids": ids,
                "versions": versions,
                "weights": _to_matrix(block).tobytes(),
            }

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_pair in records(batches):
            yield pa.concat_batches(_search_block_pair(block_pair, k))

    distinct_df = queries_df.select("vec_id", "vector").distinct()
    query_blocks_df = map_records(
        distinct_df.withColumn("version", xxhash64("vector")),
        _QUERY_BLOCK_SCHEMA,
        build_query_blocks,
    )
    hits_df = _cross_join_blocks(
        index_df, materialize(query_blocks_df, "query-blocks")
    ).mapInArrow(search_blocks, _HIT_SCHEMA)
    order_by = [desc("score"), asc("vec_id")]
    top_k_df = top_n_per_group(hits_df, ["query_id", "version"], order_by, k, "rank")
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _cross_join_blocks(index_df: DataFrame, query_blocks_df: DataFrame) -> DataFrame:
    """Cross join index and query blocks via an equi-join on grid cells, a few cells per task."""
    num_partitions = get_shuffle_partitions(index_df.sparkSession)
    index_count = max(index_df.count(), 1)
    query_count = max(query_blocks_df.count(), 1)
    # This grid shape minimizes the total replication of both sides of the join.
    grid_cols = min(
        math.ceil(math.sqrt(4 * num_partitions * query_count / index_count)),
        query_count,
    )
    grid_rows = min(math.ceil(4 * num_partitions / grid_cols), index_count)
    replicated_index_df = index_df.selectExpr(
        "*",
        f"pmod(hash(ids), {grid_rows}) AS row",
        f"explode(sequence(0, {grid_cols - 1})) AS col",
    )
    replicated_queries_df = query_blocks_df.selectExpr(
        "*",
        f"explode(sequence(0, {grid_rows - 1})) AS row",
        f"pmod(hash(query_ids), {grid_cols}) AS col",
    )
    join_keys = ["row", "col"]
    return replicated_index_df.repartition(num_partitions, *join_keys).join(
        replicated_queries_df.repartition(num_partitions, *join_keys), join_keys
    )


def _search_block_pair(block_pair: Record, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows of an index block for each query in a query block."""
    ids, min_values, query_ids, versions, all_weights = (
        np.frombuffer(block_pair[field], np.int64)
        for field in ("ids", "lows", "query_ids", "versions", "weights")
    )
    all_weights = all_weights.reshape(len(query_ids), -1)[:, : len(min_values)]
    shared_dims = all_weights.shape[1]
    slices = np.frombuffer(block_pair["slices"], np.uint64)
    slices = slices.reshape(-1, len(min_values), math.ceil(len(ids) / 64))[
        :, :shared_dims
    ]
    min_values = min_values[:shared_dims].astype(object)
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    chunk_size = max(_WORD_BATCH_SIZE // slices.shape[2], 1)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        weights = all_weights[batch]
        weight_chunks = np.split(weights, range(chunk_size, len(weights), chunk_size))
        sums = _concat_sums(
            [
                _weighted_sum(operands, _decompose_weights(chunk))
                for chunk in weight_chunks
            ]
        )
        query_idx, row_idx = _select_top_k(
            sums, _pack_bitmaps(ids != query_ids[batch, None]), k
        )
        # Slices are offsets up from a dimension's minimum; complements, down from its upper bound.
        base_scores = (
            np.where(weights > 0, min_values, min_values + (2 ** len(slices) - 1))
            * weights
        ).sum(axis=1)
        bits = sums.view(np.uint8)[:, query_idx, row_idx // 8] >> (row_idx % 8) & 1
        scores = base_scores[query_idx] + (
            2 ** np.arange(len(sums), dtype=object)
        ) @ bits.astype(object)
        yield pa.record_batch(
            {
                "query_id": query_ids[batch][query_idx],
                "version": versions[batch][query_idx],
                "vec_id": ids[row_idx],
                "score": scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
            }
        )


def _decompose_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Return, per bit position and query, the indices of operands whose weight has that bit set.

    Operands are ordered as the dimensions, then their complements (used for negative weights), and
    finally a zero operand that pads the shorter lists.
    """
    magnitudes = np.abs(weights)
    num_dims = weights.shape[1]
    operand_idx = np.arange(num_dims) + num_dims * (weights < 0)
    terms = []
    for shift in range(max(int(magnitudes.max()).bit_length(), 1)):
        is_bit_set = (magnitudes >> shift & 1).astype(bool)
        padded = np.sort(np.where(is_bit_set, operand_idx, 2 * num_dims), axis=1)
        terms.append(padded[:, : max(is_bit_set.sum(axis=1).max(), 1)].T)
    return terms


def _weighted_sum(operands: np.ndarray, terms: list[np.ndarray]) -> np.ndarray:
    """Sum each query's terms into a (slice, query, word) array, least significant slice first.

    The bitmaps for each bit position are appended to the carries from the previous one. Double
    buffering is used because allocating arrays costs more than the operations on them.
    """
    capacity = 2 * sum(map(len, terms))
    addends, carries = np.empty(
        (2, capacity, terms[0].shape[1], operands.shape[2]), np.uint64
    )
    sums, num_addends = [], 0
    while True:
        for shift, operand_idx in enumerate(terms):
            if 0 <= len(sums) - shift < len(operands):
                dest = addends[num_addends : num_addends + len(operand_idx)]
                operands[len(sums) - shift].take(
                    operand_idx, axis=0, out=dest, mode="clip"
                )
                num_addends += len(operand_idx)
        if not num_addends:
            return np.stack(sums)
        sums.append(_add_bitmaps(addends[:num_addends], carries))
        addends, carries, num_addends = carries, addends, num_addends // 2


def _add_bitmaps(bitmaps: np.ndarray, carries: np.ndarray) -> np.ndarray:
    """Carry-save add n bitmaps, overwriting them. Write n // 2 ``carries``; return the sum bit."""
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = np.bitwise_and(a, b, out=carries[:third])
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        bitmaps = bitmaps[2 * third :]
        carries = carries[third:]
    if len(bitmaps) == 2:
        np.bitwise_and(*bitmaps, out=carries[0])
    return np.bitwise_xor.reduce(bitmaps)


def _concat_sums(sums: list[np.ndarray]) -> np.ndarray:
    """Concatenate bit-sliced sums along the query axis, zero-padding them to the same bit width."""
    bit_width = max(map(len, sums))
    padding = (
        np.zeros((bit_width - len(chunk), *chunk.shape[1:]), np.uint64)
        for chunk in sums
    )
    return np.hstack([np.vstack(padded) for padded in zip(sums, padding)])


def _select_top_k(sums: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the query and row indices of each query's ``k`` largest sums."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | tied & bit_slice
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)
    # Rows still tied have equal scores. Blocks are sorted by id, so the lowest ids are taken first.
    query_idx, row_idx = _find_set_bits(tied)
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=int)
    keep_mask = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < remaining_slots[query_idx]
    )
    return np.hstack(
        [_find_set_bits(selected), (query_idx[keep_mask], row_idx[keep_mask])]
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little")
    return np.divmod(np.flatnonzero(bits.view(bool)), bits.shape[1])


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    padded = np.pad(bits.astype(bool), ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _to_matrix(block: Sequence[Record]) -> np.ndarray:
    matrix = np.zeros(
        (len(block), max(len(row["vector"]) for row in block) or 1), np.int64
    )
    for matrix_row, row in zip(matrix, block):
        matrix_row[: len(row["vector"])] = row["vector"]
    return matrix


def _to_int64_bytes(block: Sequence[Record], field: str) -> bytes:
    return np.array([row[field] for row in block], np.int64).tobytes()
