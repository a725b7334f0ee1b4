"""Test BPE pre-tokenization against the reference regex and the tokenizers library."""

from __future__ import annotations

import sys

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from storyhour.llm.bpe_words import split_words

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PIECES = [
    *"''  strevmldS1½.é漢😀\n\t\x00\x1c\x85\xa0",
    "'re",
    "'ll",
    "<a>",
    "<a> b",
    "<",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=5
)


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_regex(texts):
    assert split_words(texts).to_pylist() == [
        WORD_PATTERN.findall(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_special_tokens_are_extracted_first_by_longest_match(texts):
    def reference_split(text):
        for i, part in enumerate(regex.split("(<a> b|<a>)", text)):
            yield from [part] if i % 2 else WORD_PATTERN.findall(part)

    assert split_words(texts, ["<a>", "<a> b"]).to_pylist() == [
        list(reference_split(t)) for t in texts
    ]


def test_words_do_not_cross_document_boundaries():
    texts = ["it'", "s we'r", "", "e  ", "x"]
    expected = [["it", "'"], ["s", " we", "'", "r"], [], ["e", "  "], ["x"]]
    assert split_words(texts).to_pylist() == expected


def test_split_words_matches_tokenizers_on_full_unicode_range():
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    spans = [
        span for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]
    assert split_words([text]).to_pylist() == [
        [text[start:end] for start, end in spans]
    ]
