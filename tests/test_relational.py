"""Test the relational operators, including their handling of data skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, row_number

from storyhour.operators import relational
from storyhour.operators.components import connected_components
from storyhour.session import session_settings
from storyhour.sources import paths, scratch
from tests.support import assert_same_rows, get_final_plan, values

# Settings that make Spark treat a few thousand rows like a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have the key 'hot'."""
    key_expr = "if(id % 3 = 0, 'hot', string(id % 2000)) AS key"
    return spark.range(0, 60_000, 1, 8).selectExpr(key_expr, "md5(string(id)) AS text")


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, found int")
    assert values(relational.join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]
    null_safe_df = relational.join_lookup(df, lookup_df, ["key"], nulls_match=True)
    assert values(null_safe_df) == [(None, 2), ("", None), ("a", 1)]


def test_lookup_between_aggregations_uses_skew_join(spark, skewed):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = relational.join_lookup(
            skewed, skewed.groupBy("key").count(), ["key"]
        )
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
        )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    plan = get_final_plan(
        relational.top_n_per_group(skewed, ["key"], [desc("text")], 3, "rank")
    )
    assert (
        "Partial"
        in plan[plan.index("Exchange") :].split("WindowGroupLimit")[1].splitlines()[0]
    )


def test_distributed_row_number_matches_window_row_number(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 3, 0) contest", "pmod(hash(id), 7) score"
    )
    order_by = [desc("score"), asc("id")]
    window = Window.partitionBy("contest").orderBy(order_by)
    expected_df = df.withColumn("rank", row_number().over(window))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            relational.with_row_number(df, ["contest"], order_by, "rank"), expected_df
        )


def test_row_number_balances_partitions_for_ties_with_shared_id_prefix(spark):
    tied_df = spark.range(200_000).selectExpr(
        "1 AS contest", "50 AS score", "'ch-' || id AS child"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = relational.with_row_number(
            tied_df, ["contest"], [desc("score"), asc("child")], "rank"
        )
    partition_sizes = [
        spark.read.parquet(file).count() for file in ranked_df.inputFiles()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 50_000
    sorted_ids = sorted(f"ch-{i}" for i in range(200_000))
    assert values(ranked_df, "rank", "child") == list(enumerate(sorted_ids, 1))


def test_expand_ranges_handles_chunk_boundaries(spark):
    lengths = {
        "one": 1,
        "exact": relational.RANGE_CHUNK_SIZE,
        "long": 2 * relational.RANGE_CHUNK_SIZE + 1,
    }
    df = spark.createDataFrame(list(lengths.items()), "name string, length int")
    expanded_df = relational.expand_ranges(df, "5", "length", "number")
    expected = [
        (name, 5 + offset)
        for name in sorted(lengths)
        for offset in range(lengths[name])
    ]
    assert values(expanded_df, "name", "number") == expected


def test_upsert_replaces_rows_with_duplicate_and_null_keys(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), ("b", 4)], "key string, n int"
    )
    updates_df = spark.createDataFrame(
        [("a", 5), (None, 6), ("c", 7)], "key string, n int"
    )
    merged_df = relational.upsert_by_key(target_df, updates_df, ["key"])
    assert values(merged_df) == [(None, 6), ("a", 5), ("b", 4), ("c", 7)]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1100)],
        (7000, 7000),
    ]
    existing_paths = paths.glob_paths(
        spark, scratch_glob := f"{scratch.get_shared_folder(spark)}/storyhour-links-*"
    )
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    star_roots = dict.fromkeys([*range(1001, 1100), 2000], 1000)
    assert roots == dict.fromkeys(range(1, 300), 0) | star_roots
    assert len(paths.glob_paths(spark, scratch_glob)) == len(existing_paths) + 1
