"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of the labelled texts per partition, then sums the partial counts in one
small shuffle. Feature hashing fixes the width of the log-probability matrix, which is broadcast.
Inference converts each batch of texts to a sparse n-gram matrix and multiplies the two in NumPy.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from storyhour.llm.batches import iter_chunks, map_chunks
from storyhour.llm.documents import packed, unpack_rows

UNDETERMINED = "und"
# Size limit for the matrix that is collected and broadcast (64 MB).
MAX_MATRIX_CELLS = 1 << 24

# Number of characters hashed at a time, regardless of text length.
_WINDOW_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sentinel bucket for positions where no n-gram starts. Its weight is zero.
_NO_NGRAM = 0


class LanguageModel(NamedTuple):
    """Log priors by language, and log-likelihoods by language and bucket (0 for unseen buckets)."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest: int
    hash_bits: int


def train_language_model(
    docs: DataFrame, max_ngram: int = 3, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on ``text`` n-grams of up to ``max_ngram`` characters from rows that have a ``lang``.

    Duplicate rows are counted each time they occur. Languages whose texts contain no letters are
    dropped, so a table with no letters at all produces a model with no languages.
    """
    labelled_df = docs.filter("lang IS NOT NULL").select(
        "lang", make_valid_utf8("text")
    )
    max_languages = MAX_MATRIX_CELLS >> hash_bits
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages do not fit in the matrix; use fewer hash bits"
        )
    languages = sorted(doc_counts)
    counts = _count_ngrams(labelled_df, languages, max_ngram, hash_bits)
    has_ngrams = counts.any(axis=1)
    languages = [language for language, keep in zip(languages, has_ngrams) if keep]
    smoothed = counts[has_ngrams] + smoothing
    log_likelihoods = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    ) * counts.any(axis=0)
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, log_likelihoods.astype(np.float32), max_ngram, hash_bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language of each full ``text`` as ``lang_pred``, with a ``score``.

    The score ranges from 0 to 1. It is the predicted language's probability times the fraction of
    the text's letters seen in training, so unknown scripts score low. Ties go to the language that
    sorts first. Null texts and texts without letters get "und" with score 0, as does every text if
    the model has no languages. All input rows are preserved, including duplicates.
    """
    scored_df = packed(docs, verdict=_build_prediction_column(docs.sparkSession, model))
    return unpack_rows(
        scored_df, lang_pred=col("verdict.lang_pred"), score=col("verdict.score")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged.

    A model with no languages cannot score texts, so in that case only texts without letters are
    dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        _build_prediction_column(docs.sparkSession, model)["score"] >= min_score
    )


def _count_ngrams(
    labelled_df: DataFrame, languages: list[str], max_ngram: int, hash_bits: int
) -> np.ndarray:
    num_buckets = 1 << hash_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), num_buckets), np.int64)
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            texts_by_language = defaultdict(list)
            for language, text in zip(*chunk.to_pydict().values()):
                texts_by_language[language].append(text or "")
            for language, texts in texts_by_language.items():
                for _, _, buckets in _iter_sparse_rows(texts, max_ngram, hash_bits):
                    counts[languages.index(language)] += np.bincount(
                        buckets.ravel(), None, num_buckets
                    )
        counts[:, _NO_NGRAM] = 0
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts_df = labelled_df.mapInArrow(count_partition, "cell bigint, n bigint")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros((len(languages), num_buckets))
    matrix.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    return matrix


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = spark.sparkContext.broadcast(tuple(model))
    return map_chunks(
        make_valid_utf8("text"),
        "lang_pred string, score double",
        lambda texts: _predict(
            texts.fill_null("").to_pylist(), LanguageModel(*model_bc.value)
        ),
    )


def _predict(texts: Sequence[str], model: LanguageModel) -> pa.StructArray:
    label_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    scorable_rows = [
        row for row, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if scorable_rows and model.languages:
        log_odds, coverage = _score_texts([texts[row] for row in scorable_rows], model)
        label_ids[scorable_rows] = log_odds.argmax(axis=0)
        scores[scorable_rows] = coverage / np.exp(log_odds - log_odds.max(axis=0)).sum(
            axis=0
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _score_texts(
    texts: Sequence[str], model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return log odds by language and text, and each text's share of letters seen in training."""
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    letter_counts, seen_counts = np.zeros((2, len(texts)))
    is_seen = model.log_likelihoods.any(axis=0)
    for rows, starts, buckets in _iter_sparse_rows(
        texts, model.longest, model.hash_bits
    ):
        for sums, weights in zip(log_likelihoods, model.log_likelihoods):
            sums[rows] += np.add.reduceat(
                weights.take(buckets).sum(axis=0), starts, dtype=float
            )
        letter_counts[rows] += np.add.reduceat(buckets[0] != _NO_NGRAM, starts)
        seen_counts[rows] += np.add.reduceat(is_seen.take(buckets[0]), starts)
    # Each character is counted once per n-gram length, so normalize to avoid overstating the odds.
    return (
        model.log_priors[:, None] + log_likelihoods / model.longest,
        seen_counts / letter_counts,
    )


def _iter_sparse_rows(
    texts: Sequence[str], max_ngram: int, hash_bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield windows of the sparse text-by-bucket matrix as (row slice, row offsets, buckets)."""
    padded = [f" {text.lower()} " for text in texts]
    offsets = np.cumsum([0, *map(len, padded)])
    joined = "".join(padded) + " " * (max_ngram - 1)
    for start in range(0, offsets[-1], _WINDOW_SIZE):
        end = min(start + _WINDOW_SIZE, offsets[-1])
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        buckets = _hash_ngrams(
            joined[start : end + max_ngram - 1], max_ngram, hash_bits
        )
        yield rows, np.maximum(offsets[rows] - start, 0), buckets


def _hash_ngrams(window: str, max_ngram: int, hash_bits: int) -> np.ndarray:
    """Return the hash bucket for each n-gram length and start position.

    An n-gram never spans words, but may include the separator before or after its word.
    """
    code_points = np.frombuffer(window.encode("utf-32-le"), "<u4")
    is_word_char = np.bincount(code_points) > 0
    unique_codes = np.flatnonzero(is_word_char)
    is_word_char[unique_codes] = [
        unicodedata.category(chr(c))[0] in "LM" for c in unique_codes
    ]
    in_word = is_word_char.take(code_points)
    symbols = code_points * in_word + np.uint32(1)
    num_positions = len(code_points) - max_ngram + 1
    buckets = np.empty((max_ngram, num_positions), np.intp)
    hashes = np.zeros(num_positions, np.uint32)
    is_valid = in_word[:num_positions]
    for i in range(max_ngram):
        hashes = (
            hashes ^ (hashes >> 15) ^ symbols[i : i + num_positions]
        ) * _HASH_MULTIPLIER
        if i == 1:
            is_valid = is_valid | in_word[1 : 1 + num_positions]
        elif i > 1:
            is_valid = is_valid & in_word[i - 1 : i - 1 + num_positions]
        buckets[i] = np.maximum(hashes >> (32 - hash_bits), _NO_NGRAM + 1) * is_valid
    return buckets
