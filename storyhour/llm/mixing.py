"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks of words.

The mix is a sequence of blocks. Each block is assigned to the source with the highest quotient
target / (2 * blocks already assigned + 1), and consecutive ranges of blocks form the shards. Every
shard thus has a whole number of blocks from each source, in nearly the proportions of the full mix.

Randomness only affects document selection. Each source is reshuffled every epoch using the seed and
split into blocks, which fill the shard quotas in order. Planning never shuffles the text column.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    xxhash64,
    zeroifnull,
)

from storyhour.llm.batches import Record, map_records
from storyhour.llm.documents import deduplicate_documents, document_key, unpack_rows
from storyhour.operators.relational import RANGE_CHUNK_SIZE, expand_ranges, join_lookup
from storyhour.session import get_shuffle_partitions
from storyhour.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of sources, since their sizes are collected and broadcast.
MAX_SOURCES = 100_000
# The block size is reduced until the smallest target spans this many blocks, which keeps each
# source's rounding error under 1%.
MIN_BLOCKS_PER_SOURCE = 200

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Iterable[float]]

_SOURCE_SCHEMA = "source string, number bigint, source_size bigint, target double"
_QUOTA_SCHEMA = "shard bigint, number bigint, first_block bigint, blocks bigint, source_blocks bigint"


class MixPlan(NamedTuple):
    """Shard quotas and document selection for a data mix.

    ``quotas`` has the number of ``blocks`` of ``block_words`` words per ``shard`` and ``source``.
    ``selection`` has one row per selected document and ``epoch``, with the number of words
    ``taken`` and the ``shard`` of its first word. ``documents`` has one row per input row:
    ``doc_id``, ``size``, ``source_size``, the source's ``target`` and the total words ``taken``.
    """

    block_words: int
    quotas: DataFrame
    selection: DataFrame
    documents: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    shards: int = 64,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix by ``source``, with a budget of ``total_share`` times the total word count.

    ``weights`` is either a mapping from source to weight (0 if missing) or a function that computes
    the weights from the list of all sources in code point order. Null counts as a source and sorts
    last. No source or document is sampled more than ``max_epochs`` times. Null and blank texts have
    size 0 and are never selected. Duplicate rows count as separate documents. The plan depends on
    the rows and the seed, not on row order or partitioning.
    """
    spark = docs.sparkSession
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    keyed_df = docs.select(
        document_key("source").alias("key"), "source", word_count.alias("size")
    )
    sizes_df = materialize(
        keyed_df.withColumn("serial", monotonically_increasing_id()), "sizes"
    )

    sizes = _collect_source_sizes(sizes_df)
    shares = (
        weights(list(sizes))
        if callable(weights)
        else (weights.get(s, 0) for s in sizes)
    )
    budget = Fraction(total_share) * sum(sizes.values())
    targets = allocate_capped_budget(
        budget, shares, [max_epochs * size for size in sizes.values()]
    )
    min_target = min(filter(None, targets), default=0)
    block_words = max(min(block_words, min_target // MIN_BLOCKS_PER_SOURCE), 1)

    columns = [
        [*sizes],
        [*range(len(sizes))],
        [*sizes.values()],
        [*map(float, targets)],
    ]
    column_names = ["source", "number", "source_size", "target"]
    sources_df = broadcast(
        spark.createDataFrame(pa.table(columns, column_names), _SOURCE_SCHEMA)
    )
    metadata_df = join_lookup(
        sizes_df, sources_df, ["source"], "inner", nulls_match=True
    )
    quotas_df = materialize(
        _compute_shard_quotas(spark, targets, block_words, shards), "quotas"
    )
    selection_df = _select_documents(
        _compute_word_offsets(metadata_df, max_epochs, seed),
        quotas_df,
        block_words,
        shards,
    )
    words_taken_df = selection_df.groupBy("serial").agg(F.sum("taken").alias("taken"))
    return MixPlan(
        block_words,
        quotas_df.join(sources_df, "number").select("shard", "source", "blocks"),
        selection_df.select("key", "key.doc_id", "size", "epoch", "shard", "taken"),
        metadata_df.join(words_taken_df, "serial", "left").selectExpr(
            "key.doc_id", "size", "source_size", "target", "zeroifnull(taken) AS taken"
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once for each time that ``plan`` selects them.

    Texts are never truncated. If a source's last block ends inside a document, that document is
    included when at least half of it was selected. Rows with the same id, text and source are
    treated as duplicates.
    """
    copies_df = plan.selection.filter("2 * taken >= size").groupBy("key").count()
    selected_df = deduplicate_documents(docs, "source").join(
        materialize(copies_df, "copies"), "key"
    )
    # Explode up to one chunk of copies within the partition. Spread the rest out to avoid skew.
    local_df = selected_df.selectExpr(
        "row", f"explode(sequence(1, least(count, {RANGE_CHUNK_SIZE})))"
    )
    overflow_sql = f"count - {RANGE_CHUNK_SIZE}"
    overflow_df = expand_ranges(
        selected_df.filter(f"{overflow_sql} > 0"), "1", overflow_sql, "copy"
    )
    return unpack_rows(local_df.select("row").union(overflow_df.select("row")))


def allocate_capped_budget(
    budget: Fraction, weights: Iterable[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess until no cap is exceeded."""
    shares = [Fraction(weight) for _, weight in zip(caps, weights)]
    if len(shares) < len(caps) or any(share < 0 for share in shares):
        raise ValueError("every source needs a weight of at least 0")
    targets = [Fraction(0)] * len(caps)
    remaining_shares = sum(shares)
    active_sources = (source for source, share in enumerate(shares) if share)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / shares[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), budget * shares[source] / remaining_shares
        )
        budget -= targets[source]
        remaining_shares -= shares[source]
    return targets


def apportion_sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Assign each seat to the party with the highest quotient votes / (2 * seats won + 1).

    Ties go to the first party. Rounding quotas at a common divisor selects exactly the quotients
    above a threshold, so all but the last few seats are assigned in one step, whatever the total.
    """
    if not any(votes):
        return [0] * len(votes)
    seats_per_vote = Fraction(max(seats - len(votes), 0)) / sum(votes)
    allocated = [math.floor(count * seats_per_vote + Fraction(1, 2)) for count in votes]
    heap = sorted(
        (-count / (2 * allocated[party] + 1), party)
        for party, count in enumerate(votes)
    )
    for _ in range(seats - sum(allocated)):
        party = heap[0][1]
        allocated[party] += 1
        heapq.heapreplace(heap, (-votes[party] / (2 * allocated[party] + 1), party))
    return allocated


def _collect_source_sizes(sizes_df: DataFrame) -> dict[str | None, int]:
    sizes = sizes_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"over {MAX_SOURCES} sources; group them into coarser ones first"
        )
    return dict(sorted(sizes, key=lambda row: (row.source is None, row.source)))


def _compute_shard_quotas(
    spark: SparkSession, targets: list[Fraction], block_words: int, shards: int
) -> DataFrame:
    """Compute the range of blocks that each shard takes from each source.

    Sainte-Laguë is house-monotone: increasing the total never reduces a source's allocation.
    """
    total_blocks = round(sum(targets) / block_words)
    source_totals = apportion_sainte_lague(targets, total_blocks)

    def apportion_shards(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            starts = apportion_sainte_lague(
                targets, total_blocks * row["shard"] // shards
            )
            ends = apportion_sainte_lague(
                targets, total_blocks * (row["shard"] + 1) // shards
            )
            for source_id, (start, end, total) in enumerate(
                zip(starts, ends, source_totals)
            ):
                if end > start:
                    quota = {
                        "first_block": start,
                        "blocks": end - start,
                        "source_blocks": total,
                    }
                    yield row | quota | {"number": source_id}

    num_partitions = min(shards, spark.sparkContext.defaultParallelism)
    return map_records(
        spark.range(0, shards, 1, num_partitions).toDF("shard"),
        _QUOTA_SCHEMA,
        apportion_shards,
    )


def _compute_word_offsets(metadata_df: DataFrame, epochs: int, seed: int) -> DataFrame:
    """Return a row per document and epoch, with its word offset in its source as ``before``.

    The prefix sum is computed within slices of a uniform random sort key. Larger sources get more
    slices, and only a source's slice totals are accumulated in a single task.
    """
    spark = metadata_df.sparkSession
    total_words = metadata_df.agg(F.sum("size")).scalar()
    num_slices = ceil(
        col("source_size") / total_words * (4 * get_shuffle_partitions(spark))
    )
    sliced_df = (
        metadata_df.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {epochs - 1:d})) AS epoch")
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
        .withColumn("slice", floor((col("draw") / 2.0**64 + 0.5) * num_slices))
        .select("number", "epoch", "slice", "draw", "key", "serial", "size")
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_offset = f"sum(size) OVER (PARTITION BY number ORDER BY epoch, slice {frame})"
    doc_offset = f"sum(size) OVER (PARTITION BY number, epoch, slice ORDER BY draw, serial {frame})"
    join_keys = ["number", "epoch", "slice"]
    totals_df = sliced_df.groupBy(*join_keys).agg(F.sum("size").alias("size"))
    return (
        sliced_df.selectExpr("*", f"zeroifnull({doc_offset}) AS within")
        .join(
            totals_df.selectExpr(*join_keys, f"zeroifnull({slice_offset}) AS start"),
            join_keys,
        )
        .withColumn("before", expr("start + within"))
    )


def _select_documents(
    offsets_df: DataFrame, quotas_df: DataFrame, block_words: int, shards: int
) -> DataFrame:
    """Select the documents that start in an allocated block, with their shard and words taken."""
    # Bin both sides into ranges of about one shard to turn the range join into an equi-join.
    strided_df = quotas_df.withColumn(
        "stride", expr(f"source_blocks DIV {shards:d} + 1")
    )
    bins_sql = "sequence(first_block DIV stride, (first_block + blocks - 1) DIV stride)"
    binned_quotas_df = strided_df.withColumn("stretch", explode(expr(bins_sql))).drop(
        "stride"
    )
    return (
        offsets_df.join(
            broadcast(strided_df.select("number", "stride").distinct()), "number"
        )
        .selectExpr(
            "*", f"before DIV {block_words:d} AS block", "block DIV stride AS stretch"
        )
        .join(binned_quotas_df, ["number", "stretch"])
        .filter("block >= first_block AND block < first_block + blocks")
        .withColumn(
            "taken", expr(f"least(size, source_blocks * {block_words:d} - before)")
        )
    )
