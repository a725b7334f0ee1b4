"""Test that shuffle optimizations (Bloom filters, packed IDs, in-place writes) preserve results."""

from __future__ import annotations

import pytest

from storyhour.functions.packing import pack_id, unpack_id
from storyhour.operators import sieve
from storyhour.operators.sieve import KeyBloomFilter
from storyhour.plans.erasure import BUILT_TABLES, Records
from storyhour.plans.warehouse import Warehouse
from storyhour.queries.season import load_relations
from storyhour.sources.tables import is_grouped_by_partition
from tests.support import assert_same_rows, make_book, checkout, make_relations, values


def test_bloom_filter_matches_null_keys_and_different_integer_widths(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "n int")
    bloom_filter = KeyBloomFilter.of(
        spark.createDataFrame([(1,), (None,)], "n bigint"), ["n"]
    )
    assert values(bloom_filter.caught(df), "n") == [None, 1, 1]
    assert values(bloom_filter.passed(df), "n") == [2]


@pytest.mark.parametrize("words", [1, 8, sieve.SIEVE_WORDS])
def test_sessions_are_unaffected_by_bloom_filter_saturation(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    relations = load_relations(spark, awkward_dir)
    assert_same_rows(relations.to_store("fact_sessions"), relations.fact_sessions)


def test_pack_id_round_trips_any_string_and_packs_uuid_into_16_bytes(spark):
    # Synthetic test IDs.
    uuid = "30313233-3435-3637-3839-61626364656a"
    raw_ids = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        "0123456789abcdej",
        "é" * 8,
        "x" * 15,
        "\0",
        "",
        None,
    ]
    df = spark.createDataFrame([(raw_id,) for raw_id in raw_ids], "id string")
    packed_df = df.withColumn("packed", pack_id("id")).withColumn(
        "back", unpack_id("packed")
    )
    rows = packed_df.collect()
    assert [row.back for row in rows] == raw_ids
    assert len(rows[0].packed) == 16


def test_days_spread_across_all_partitions_are_not_considered_grouped(spark):
    df = spark.range(0, 800, 1, 8)
    assert is_grouped_by_partition(df.selectExpr("id DIV 20 AS day"), "day")
    assert not is_grouped_by_partition(df.selectExpr("id % 40 AS day"), "day")


def test_erasure_recomputes_rows_for_all_affected_children(spark, tmp_path):
    retained_events = [
        checkout("shared", child_id="friend"),
        checkout(
            "own",
            child_id="reader",
            books=[make_book("Owl", "Birds"), make_book("Jay", "Birds")],
        ),
        checkout("apart", child_id="stranger", books=[make_book("Elm", "Trees")]),
        checkout("nameless", child_id=None),
    ]
    erased_events = [
        checkout("shared", child_id="leaver", books=[make_book("Owl", "Night")]),
        checkout("bookless", child_id="leaver"),
        checkout("bookless", child_id=None),
    ]
    warehouse = Warehouse.in_folder(spark, str(tmp_path / "built"))
    records = Records(spark, str(tmp_path / "sources"), warehouse)
    records.store(make_relations(spark, retained_events + erased_events))
    records.erase(spark.createDataFrame([("leaver",)], "child_id string"))
    for name in BUILT_TABLES:
        assert_same_rows(
            warehouse.read(name), make_relations(spark, retained_events)[name]
        )
