"""Relational building blocks that are resilient to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from storyhour.functions.packing import get_id_columns, pack_id, unpack_id
from storyhour.sources.scratch import materialize

# Maximum number of range values that one row is exploded into in a single step.
RANGE_CHUNK_SIZE = 10_000
# Ranges up to this length are exploded without a shuffle.
SHORT_RANGE_THRESHOLD = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table on same-named keys, in a way that lets Spark split skewed partitions.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle and
    nothing downstream relies on the join's partitioning. A plain join to an aggregate, or one
    followed by an aggregate on the same key, shares that partitioning and leaves the hot key in
    one task. A null-safe join is partitioned on derived keys and so never shares it. Small
    tables are still broadcast, based on their runtime size.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates``, replacing all target rows with the same keys. Null keys match."""
    unchanged = join_lookup(
        target, updates.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unchanged.unionByName(updates.selectExpr(*target.columns))


def repartition_by_period(df: DataFrame, period_col: str) -> DataFrame:
    """Repartition by day or month, packing the string ``_id`` columns for the shuffle."""
    id_cols = get_id_columns(df, "string")
    shuffled = df.withColumns({name: pack_id(name) for name in id_cols}).hint(
        "rebalance", period_col
    )
    return shuffled.withColumns({name: unpack_id(name) for name in id_cols})


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit before the shuffle too, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n:d}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, with all its columns. Null keys form a group."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, without sorting a whole group in one task.

    The rows are range-partitioned, sorted and materialized with their positions. A row's number
    is its position in its partition plus the group's row counts in earlier partitions, so only
    those counts are ever collected in a single task.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(position_cols), "sorted")
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        indexed.groupBy(*keys, "_slice")
        .agg(expr("count(*) AS _size"), expr("max(_place) AS _last"))
        .select(*keys, "_slice", (running_count - col("_last")).alias("_shift"))
    )
    with_offsets = join_lookup(
        indexed, offsets, [*keys, "_slice"], "inner", nulls_match=True
    )
    return with_offsets.selectExpr(*df.columns, f"_place + _shift AS {output_col}")


def expand_ranges(df: DataFrame, start: str, length: str, output_col: str) -> DataFrame:
    """Explode each row into ``length`` (at least 1) rows, numbered from ``start`` in ``output_col``.

    Long ranges are split into chunks and rebalanced across the cluster before being exploded.
    """
    end = f"({start}) + ({length}) - 1"
    chunks = df.selectExpr(
        "*",
        f"bigint({end}) AS _last",
        f"explode(sequence(bigint({start}), bigint({end}), {RANGE_CHUNK_SIZE}L)) AS _first",
    )
    values = expr(
        f"explode(sequence(_first, least(_first + {RANGE_CHUNK_SIZE - 1}, _last)))"
    )
    is_short = expr(f"({length}) <= {SHORT_RANGE_THRESHOLD}")
    rebalanced = chunks.filter(is_short).union(
        chunks.filter(~is_short).hint("rebalance")
    )
    return rebalanced.withColumn(output_col, values).drop("_first", "_last")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter on it. A generator's output is
    not inlined, and a single-row generator stays inside whole-stage code generation.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(
        *[lit(value).alias(name) for name, value in constants.items()], "*"
    )
