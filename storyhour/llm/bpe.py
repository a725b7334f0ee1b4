"""Byte-level BPE encoding and decoding, using vectorized NumPy merge rounds.

The distinct words in a batch of texts are concatenated into one array of symbols. In each round,
new adjacent pairs are looked up by binary search in the sorted pair keys, and every word merges its
lowest-ranked pair. A word is removed from the array once it has no mergeable pairs. There is no
shuffle, and only the vocabulary is broadcast.

A word needs one round per distinct merge. Words are therefore split wherever no merge joins two
adjacent bytes, and the segments are merged in parallel, which gives the same ids in fewer rounds.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from storyhour.llm.batches import map_chunks
from storyhour.llm.bpe_words import split_words
from storyhour.llm.documents import packed, unpack_rows

_NO_MERGE = np.iinfo(np.int32).max
_NOT_LOOKED_UP = -1


class Vocabulary(NamedTuple):
    """Array-backed tokenizer. ``pair_keys`` and ``spellings`` end with a sentinel for unknowns.

    ``joinable[a, b]`` is true if a merge joins a token ending in byte a to one starting with b.
    """

    byte_ids: np.ndarray
    joinable: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    added_ids: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library.

    Truncation and padding are ignored. Other settings that would change the ids raise ValueError.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_config(config)
    token_to_id = config["model"]["vocab"]
    merges = config["model"]["merges"]
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    keys = np.array(
        [
            *(token_to_id[left] << 32 | token_to_id[right] for left, right in pairs),
            2**63 - 1,
        ]
    )
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = _build_byte_decoder()
    id_to_bytes = {id_: content.encode() for content, id_ in added_ids.items()}
    id_to_bytes |= {
        token_to_id[token]: bytes(map(byte_decoder.get, token))
        for token in token_to_id.keys() - added_ids.keys()
    }
    joinable = np.zeros((256, 256), bool)
    for left, right in pairs:
        joinable[byte_decoder[left[-1]], byte_decoder[right[0]]] = True
    return Vocabulary(
        byte_ids=np.array(
            [token_to_id[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        ),
        joinable=joinable,
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        merged_ids=np.array(
            [token_to_id[left + right] for left, right in pairs], np.int32
        ),
        spellings=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        ),
        added_ids=added_ids,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncation. Null or empty text has no ids.

    Special tokens are not inserted, but any that appear in the text are encoded with their own id.
    All input rows are preserved, including duplicates.
    """
    encode_fn = _bind_vocabulary(_encode, docs.sparkSession, vocabulary)
    return docs.withColumn(
        "ids", map_chunks(make_valid_utf8("text"), "array<int>", encode_fn)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_fn = _bind_vocabulary(_decode, df.sparkSession, vocabulary)
    return df.withColumn("decoded", map_chunks(col("ids"), "string", decode_fn))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF to avoid sending the ids back to Python."""
    round_trip_fn = _bind_vocabulary(_round_trip, docs.sparkSession, vocabulary)
    round_trip_col = map_chunks(
        make_valid_utf8("text"), "ids array<int>, decoded string", round_trip_fn
    )
    return unpack_rows(
        packed(docs, trip=round_trip_col),
        ids=col("trip.ids"),
        decoded=col("trip.decoded"),
    )


def _bind_vocabulary(
    step: Callable[[pa.Array, Vocabulary], pa.Array],
    spark: SparkSession,
    vocabulary: Vocabulary,
) -> Callable[[pa.Array], pa.Array]:
    broadcast_vocabulary = spark.sparkContext.broadcast(tuple(vocabulary))
    return lambda chunk: step(chunk, Vocabulary(*broadcast_vocabulary.value))


def _round_trip(texts: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
    ids = _encode(texts, vocabulary)
    return pa.StructArray.from_arrays(
        [ids, _decode(ids, vocabulary)], ["ids", "decoded"]
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    added_ids = vocabulary.added_ids
    words = split_words(texts.fill_null("").to_pylist(), added_ids)
    # Prepend the added tokens so that they get the first dictionary indices.
    dict_encoded = pa.concat_arrays(
        [pa.array(list(added_ids), pa.string()), words.values]
    ).dictionary_encode()
    added_id_lists = pa.array(
        [[id_] for id_ in added_ids.values()], pa.list_(pa.int32())
    )
    distinct_id_lists = pa.concat_arrays(
        [
            added_id_lists,
            _tokenize_words(dict_encoded.dictionary[len(added_ids) :], vocabulary),
        ]
    )
    id_lists = distinct_id_lists.take(dict_encoded.indices[len(added_ids) :])
    return pa.ListArray.from_arrays(
        id_lists.offsets.take(words.offsets), id_lists.values
    )


def _tokenize_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word."""
    word_bytes = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
    word_idx = np.repeat(np.arange(len(words), dtype=np.int32), pc.binary_length(words))
    is_segment_start = np.diff(word_idx, prepend=-1) > 0
    is_segment_start[1:] |= ~vocabulary.joinable[word_bytes[:-1], word_bytes[1:]]
    segment_ids = is_segment_start.cumsum(dtype=np.int32) - 1
    token_ids, segment_ids = _apply_merges(
        vocabulary.byte_ids[word_bytes], segment_ids, vocabulary
    )
    token_counts = np.bincount(
        word_idx[is_segment_start][segment_ids], minlength=len(words)
    )
    return pa.ListArray.from_arrays(np.append(0, token_counts.cumsum()), token_ids)


def _apply_merges(
    symbols: np.ndarray, segment_ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges within each segment and return the final symbols and their segment ids."""
    ranks = np.full(len(symbols), _NOT_LOOKED_UP, np.int32)
    final_symbols = [symbols[:0]]
    final_segment_ids = [segment_ids[:0]]
    while len(symbols):
        segment_ends = np.flatnonzero(
            np.append(segment_ids[1:] != segment_ids[:-1], True)
        )
        ranks[segment_ends] = _NO_MERGE
        unranked_idx = np.flatnonzero(ranks == _NOT_LOOKED_UP)
        ranks[unranked_idx] = _pair_ranks(
            symbols[unranked_idx], symbols[unranked_idx + 1], vocabulary
        )
        lengths = np.diff(segment_ends, prepend=-1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, segment_ends - lengths + 1), lengths
        )
        is_active = min_ranks != _NO_MERGE
        final_symbols.append(symbols[~is_active])
        final_segment_ids.append(segment_ids[~is_active])
        merge_idx = _drop_overlapping_merges(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        ranks[merge_idx - 1] = ranks[merge_idx] = _NOT_LOOKED_UP
        is_active[merge_idx + 1] = False
        symbols = symbols[is_active]
        segment_ids = segment_ids[is_active]
        ranks = ranks[is_active]
    segment_ids = np.concatenate(final_segment_ids)
    sort_idx = np.argsort(segment_ids, kind="stable")
    return np.concatenate(final_symbols)[sort_idx], segment_ids[sort_idx]


def _pair_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    keys = left.astype(np.int64) << 32 | right
    idx = np.searchsorted(vocabulary.pair_keys, keys)
    return np.where(
        vocabulary.pair_keys[idx] == keys, vocabulary.pair_ranks[idx], _NO_MERGE
    )


def _drop_overlapping_merges(places: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so "aaa" merges only its first pair."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - run_starts) % 2 == 0]


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    unknown_id = len(vocabulary.spellings) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = vocabulary.spellings.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
    byte_strings = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes), b""
    ).to_pylist()
    return pa.array(
        [byte_string.decode(errors="replace") for byte_string in byte_strings],
        pa.string(),
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 is as is; other bytes start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalising or other options is supported"
        )
