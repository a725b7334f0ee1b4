"""Test batched BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import os
import random
import string
import unicodedata
from unittest import mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storyhour.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, values


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_reference_on_sample_corpus(spark, sample_dir, library):
    expected = []
    for row in sorted(
        read_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = sha256(",".join(map(str, ids))), sha256(row["text"])
        expected.append((row["doc_id"], len(ids), *digests))
    assert values(queries.token_digests(spark, sample_dir)) == expected


def test_edge_case_texts_match_reference_and_round_trip(spark, library, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"ab .=!0é漢😀\n\r\t\x00\x1c\x85\u00a0\u2028",
        "  ",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|",
    ]
    assigned_chars = [
        chr(n)
        for n in range(0x20000)
        if unicodedata.category(chr(n)) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
        *(char * n for char in "a.=0 \n" for n in range(1, 70)),
        "".join(f"a{char}1{char}'s" for char in assigned_chars),
        generate_text(1, 3000).replace(" ", ""),
        generate_text(2, 500_000),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    result = bpe.encode_and_decode(docs_df, vocabulary).toArrow().sort_by("doc_id")
    assert result.column_names == [*docs_df.columns, "ids", "decoded"]
    for text, row in zip(texts, result.to_pylist(), strict=True):
        assert row["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == (text or "")


def test_long_word_encodes_in_few_merge_rounds(library, vocabulary):
    word = "".join(random.Random(3).choices(string.ascii_letters, k=200_000))
    with mock.patch.object(bpe, "_pair_ranks", wraps=bpe._pair_ranks) as pair_ranks_spy:
        ids = bpe._encode(pa.array([word]), vocabulary).to_pylist()
    assert ids == [library.encode(word, add_special_tokens=False).ids]
    assert pair_ranks_spy.call_count < 50


def test_unicode_chars_newer_than_reference_do_not_start_contractions(
    library, vocabulary
):
    text = "\u088f's \U000323b0'll \U00011de0'd"
    ids = bpe._encode(pa.array([text]), vocabulary).to_pylist()
    assert ids == [library.encode(text, add_special_tokens=False).ids]


def test_separate_encode_and_decode_preserve_duplicate_rows(spark, vocabulary):
    docs_df = make_documents(spark, [None, "", "Hello <|endoftext|>"])
    decoded_df = bpe.decode(bpe.encode(docs_df.union(docs_df), vocabulary), vocabulary)
    assert (
        collect_in_id_order(decoded_df, "decoded")
        == [""] * 4 + ["Hello <|endoftext|>"] * 2
    )


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(2)
    id_lists = [
        rng.choices(range(id_limit), k=12)
        for id_limit in (256, 50_257, 70_000)
        for _ in range(50)
    ]
    rows = list(enumerate([*id_lists, None, [None, -1, 0]]))
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), vocabulary
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_in_id_order(decoded_df, "decoded") == [*expected, "", "!"]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
