"""Test that sortable ID encoding preserves string order and round-trips losslessly."""

from __future__ import annotations

from storyhour.functions.packing import encode_sortable_ids, decode_sortable_ids
from tests.volume import make_deterministic_uuid


def test_sortable_ids_preserve_order_of_valid_and_malformed_uuids(spark):
    # These IDs and their malformed variants are synthetic.
    nil_uuid = "00000000-0000-0000-0000-000000000000"
    uuids = [
        make_deterministic_uuid(1),
        *(nil_uuid.replace("0", digit) for digit in "09af"),
    ]
    variants = {
        prefix_uuid[:position] + replacement + suffix
        for prefix_uuid in uuids
        for position in range(37)
        for replacement in ["", *"\0,-.09:A`afg\u00e9"]
        for suffix in ["", *(suffix_uuid[position + 1 :] for suffix_uuid in uuids)]
    }
    sorted_ids = [None, *sorted(variants, key=str.encode)]
    df = spark.createDataFrame(
        [(raw_id,) for raw_id in reversed(sorted_ids)], "some_id string"
    )
    encoded_df = encode_sortable_ids(df).orderBy("some_id")
    assert [
        row.some_id for row in decode_sortable_ids(encoded_df).collect()
    ] == sorted_ids
    assert len(encoded_df.collect()[sorted_ids.index(uuids[0])].some_id) == 17
