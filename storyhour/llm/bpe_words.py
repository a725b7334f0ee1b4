r"""Vectorized pre-tokenization for byte-level BPE.

Texts are split into words, and BPE merges never cross a word boundary. Words match this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on the neighbouring characters, so all boundaries are found with array
comparisons, and words are stored as offsets into one buffer rather than as Python strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# English contraction suffixes, which form one word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# ASCII separator characters, which Arrow treats as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def split_words(
    texts: Sequence[str], special_tokens: Iterable[str] = ()
) -> pa.ListArray:
    """Split each text into words, keeping every occurrence of ``special_tokens`` as one word."""
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    longest_first = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_pattern = re.compile(longest_first or "(?!)")
    special_spans = [
        (start + match.start(), start + match.end())
        for text, start in zip(texts, text_offsets)
        for match in special_pattern.finditer(text)
    ]
    hard_boundaries = np.zeros(len(joined) + 1, bool)
    hard_boundaries[text_offsets] = hard_boundaries[
        np.array(special_spans, np.intp)
    ] = True
    boundaries = _find_word_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), hard_boundaries
    )
    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    list_offsets = np.searchsorted(np.flatnonzero(boundaries), text_offsets)
    return pa.ListArray.from_arrays(
        list_offsets, _split_at_boundaries(joined.encode(), boundaries)
    )


def _find_word_boundaries(
    code_points: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the word boundaries before each character and after the last one.

    Words never cross ``hard_boundaries``.
    """
    classes = _classify_code_points(code_points)
    is_space = classes == _SPACE
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    # The last character of a whitespace run is its own word or, if a space, prefixes the next word.
    boundaries[:-2] |= is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
    apostrophes = np.flatnonzero(boundaries[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        starts = apostrophes + 1
        for offset, letter in enumerate(suffix):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        boundaries[starts], boundaries[starts + len(suffix)] = False, True
    return boundaries


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, using Arrow's Unicode tables."""
    counts = np.bincount(code_points)
    unique_codes = np.flatnonzero(counts)
    chars = pa.array(map(chr, unique_codes), pa.string())
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    lookup = np.full(len(counts), _OTHER, np.uint8)
    for char_class, predicate in zip((_LETTER, _NUMBER, _SPACE), predicates):
        lookup[unique_codes[predicate(chars).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    lookup[_SEPARATORS] = _OTHER
    return lookup.take(code_points)


def _split_at_boundaries(content: bytes, boundaries: np.ndarray) -> pa.StringArray:
    """Split UTF-8 bytes into strings, given a boundary mask indexed by character."""
    is_char_start = np.append(np.frombuffer(content, np.uint8) & 0xC0 != 0x80, True)
    byte_boundaries = np.zeros(len(is_char_start), bool)
    byte_boundaries[is_char_start] = boundaries
    offsets = pa.array(np.flatnonzero(byte_boundaries), pa.int32())
    _, offset_buffer = offsets.buffers()
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(content)
    )
