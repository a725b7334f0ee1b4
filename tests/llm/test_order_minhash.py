"""Test Order MinHash against a reference implementation and on edits plain MinHash misses."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from storyhour.llm.order_minhash import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def spark_hash(*parts):
    seed = 42
    for part in parts:
        seed = xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


def plain_tuples(text, k=5, size=2, count=64):
    """Return each permutation's lowest-ranked k-mer occurrences in text order, via a full sort."""
    tokens = [struct.pack("<q", spark_hash(word.encode())) for word in text.split()]
    ends = range(1, len(tokens) + k)
    kmers = [
        spark_hash(*tokens[max(end - k, 0) : end][::-1]) >> 32 << 32 for end in ends
    ]
    occurrences, ranks = Counter(), []
    for position, kmer in enumerate(kmers):
        ranks.append(
            spark_hash(struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer]))
            >> 32
            << 32
        )
        ranks[-1] |= position
        occurrences[kmer] += 1
    offsets = [(2 * i + 1 - count) * 2**63 // count for i in range(count)]
    permutations = [
        sorted(range(len(kmers)), key=lambda i: (ranks[i] - offset) % 2**64)
        for offset in offsets
    ]
    return [
        [kmers[position] for position in sorted(permutation[:size])]
        for permutation in permutations
    ]


def compute_similarity(spark, left_text, right_text, **options):
    pair_df = spark.createDataFrame(
        [(left_text, right_text)], "one string, other string"
    )
    for column in pair_df.columns:
        pair_df = with_fingerprint(pair_df, column, column, tuples=512, **options)
    return pair_df.select(fingerprint_similarity("one", "other")).first()[0]


def test_fingerprints_match_reference(spark):
    texts = ["", "one", "a " * 300, f"{generate_text(1, 9)} " * 40]
    texts += [generate_text(num_words, num_words) for num_words in (2, 4, 12, 60, 900)]
    tuples_df = spark.createDataFrame(
        list(enumerate(map(plain_tuples, texts))),
        "doc_id int, tuples array<array<bigint>>",
    )
    expected_df = tuples_df.withColumn(
        "fingerprint", expr("transform(tuples, t -> hash(t))")
    )
    result_df = with_fingerprint(make_documents(spark, texts))
    assert collect_in_id_order(result_df, "fingerprint") == collect_in_id_order(
        expected_df, "fingerprint"
    )


def test_similarity_decreases_with_edit_distance(spark):
    words = generate_text(1, 2000).split()
    replacements = generate_text(2, 2000).split()
    edited_texts = [
        " ".join(replacements[:n] + words[n:]) for n in (0, 100, 500, 1000, 2000)
    ]
    scores = [compute_similarity(spark, " ".join(words), text) for text in edited_texts]
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and scores == sorted(set(scores), reverse=True)
    )


def test_reordered_and_repeated_passages_reduce_similarity(spark):
    first = generate_text(1, 1500)
    second = generate_text(2, 1500)
    swapped = f"{first} {second}", f"{second} {first}"
    assert compute_similarity(spark, *swapped, tuple_size=1) > 0.95
    assert compute_similarity(spark, *swapped) == pytest.approx(0.5, abs=0.1)
    assert compute_similarity(spark, first, f"{first} {first}") == pytest.approx(
        0.25, abs=0.1
    )


def test_cjk_text_is_compared_by_character(spark):
    text = "".join(chr(0x4E00 + n * n % 5000) for n in range(400))
    assert 0.8 < compute_similarity(spark, text, text[:200] + "の" + text[200:]) < 1


def test_fingerprint_handles_edge_cases_and_duplicates_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "b " * 200_000]
        )
    )
    fingerprinted_df = with_fingerprint(docs_df.union(docs_df))
    assert fingerprinted_df.columns == docs_df.columns
    digests = collect_in_id_order(
        fingerprinted_df.withColumn("hex", fingerprint_to_hex("fingerprint")), "hex"
    )
    assert digests[::2] == digests[1::2] and {
        len(bytes.fromhex(text)) for text in digests
    } == {256}
    assert len(set(digests[:6])) == 1 and len(set(digests)) == len(digests) // 2 - 2


def test_text_is_tokenized_once_in_jvm_without_shuffle(spark):
    plan = get_physical_plan(
        with_fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_filter_does_not_recompute_fingerprint(spark):
    fingerprinted_df = with_fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    assert (
        get_physical_plan(fingerprinted_df.filter("fingerprint[0] > 0")).count(
            "regexp_extract_all"
        )
        == 1
    )
