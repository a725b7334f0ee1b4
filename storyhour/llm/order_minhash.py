"""Order MinHash fingerprints, which are sensitive to edit distance as well as content overlap.

The method is from Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each
k-mer is tagged with its occurrence number, so duplicates count separately. For each of several
random permutations, the smallest few k-mers are sorted by text position and hashed as a tuple. Two
texts match on a tuple only if they contain those k-mers in the same order.

The permutations are rotations of a single hash ring, so one sort plus a binary search per tuple
replaces a pass over the text per tuple. Everything runs as row-level SQL, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    lower,
    size,
    transform,
    zip_with,
)

from storyhour.llm.documents import packed, unpack_rows
from storyhour.operators.relational import with_columns_evaluated_once

# Thai, Lao, kana and the common CJK ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
# Bit masks to pack a hash and a text position into one long, which sorts much faster than a struct.
_HASH = f"{-(1 << 32)}L"
_PLACE = f"{(1 << 32) - 1}L"


def with_fingerprint(
    df: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    kmer_size: int = 5,
    tuple_size: int = 2,
    tuples: int = 64,
) -> DataFrame:
    """Add a ``name`` column with each full text's fingerprint, an array of ``tuples`` integers.

    Tokens are words, or single characters in scripts without spaces. The text is padded at both
    ends, so even the shortest text produces k-mers. Null, empty and blank texts have the same
    fingerprint. All input rows are preserved, including duplicates.
    """
    if min(kmer_size, tuple_size, tuples) < 1:
        raise ValueError("kmer_tokens, tuple_size and tuples must be positive")
    tokens = f"transform(regexp_extract_all(text, r'{_TOKEN_PATTERN}', 0), token -> xxhash64(token))"
    window = ", ".join(f"get(tokens, place - {lag})" for lag in range(kmer_size))
    kmers = f"""
        transform(sequence(0, greatest(size(tokens) + {kmer_size - 2}, 0)),
                  place -> (xxhash64({window}) & {_HASH}) | place)"""
    # After sorting, the occurrences of a k-mer are adjacent and in text order.
    occurrence = f"""
        if(get(grouped, index - 1) >= (kmer & {_HASH}),
           index - {bisect_left_sql("grouped", f"kmer & {_HASH}")}, 0)"""
    ring = f"""
        sort_array(transform(grouped, (kmer, index) ->
            (xxhash64(kmer & {_HASH}, {occurrence}) & {_HASH}) | (kmer & {_PLACE})))"""
    origins = ", ".join(
        f"{(2 * i + 1 - tuples) * 2**63 // tuples}L" for i in range(tuples)
    )
    positions = ", ".join(
        f"ring[(start + {n}) % size(ring)] & {_PLACE}" for n in range(tuple_size)
    )
    signature = f"""
        transform(transform(array({origins}), origin -> {bisect_left_sql("ring", "origin")}),
                  start -> hash(transform(sort_array(array({positions})),
                                          place -> kmers[int(place)] & {_HASH})))"""
    # If Catalyst inlined an array into a lambda, it would be recomputed for every element. These
    # projections are not collapsed because each array is referenced several times, and filters are
    # not pushed down past the last step.
    ring_df = (
        packed(df, text=coalesce(text, lit("")))
        .selectExpr("row", f"{tokens} AS tokens")
        .selectExpr("row", f"{kmers} AS kmers")
        .selectExpr("row", "kmers", "sort_array(kmers) AS grouped")
        .selectExpr("row", "kmers", f"{ring} AS ring")
    )
    signatures_df = with_columns_evaluated_once(ring_df, signature=expr(signature))
    return unpack_rows(signatures_df, **{name: col("signature")})


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples: 1 for identical texts, 0 for unrelated ones."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return size(matches) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight lowercase hex digits per tuple."""
    digits = transform(
        fingerprint, lambda value: F.hex(lit(1 << 40) + value).substr(-8, 8)
    )
    return lower(array_join(digits, ""))


def bisect_left_sql(sorted_array: str, value: str) -> str:
    """Build a SQL binary search that counts the elements of ``sorted_array`` below ``value``."""
    return f"""
        aggregate(sequence(int(log2(size({sorted_array}) + 1.5D)), 0), 0, (below, power) ->
            if(get({sorted_array}, below + shiftleft(1, power) - 1) < ({value}),
               below + shiftleft(1, power), below))"""
