"""Test language identification against unhashed naive Bayes and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from storyhour.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_dataframe,
    collect_in_id_order,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, values

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "ba de ki zö ñu", "cc": "ba de ki lo ша"}
LABELLED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 80, SYLLABLES[lang]), lang)
    for doc_id, lang in enumerate(["aa", *SYLLABLES] * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_rows = [(90, "qqq", None), (91, None, None)]
    return language.train_language_model(
        make_dataframe(spark, "documents", LABELLED_DOCUMENTS + unlabelled_rows),
        hash_bits=20,
    )


def count_ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    ngrams = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def likelihood(counts, ngram):
    return (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**20)


def reference_posteriors(text):
    counts = {
        lang: count_ngrams(
            " ".join(t for _, t, label in LABELLED_DOCUMENTS if label == lang)
        )
        for lang in SYLLABLES
    }
    known_ngrams = {
        ngram: n
        for ngram, n in count_ngrams(text).items()
        if any(ngram in c for c in counts.values())
    }
    log_scores = {
        lang: math.log(sum(label == lang for *_, label in LABELLED_DOCUMENTS))
        + sum(
            n / 3 * math.log(likelihood(lang_counts, ngram))
            for ngram, n in known_ngrams.items()
        )
        for lang, lang_counts in counts.items()
    }
    weights = {
        lang: math.exp(score - max(log_scores.values()))
        for lang, score in log_scores.items()
    }
    return {lang: weight / sum(weights.values()) for lang, weight in weights.items()}


def test_scores_match_unhashed_naive_bayes(spark, model):
    texts = [
        generate_text(n, 1 + n % 3, syllables)
        for n in range(12)
        for syllables in SYLLABLES.values()
    ]
    long_text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 40_000, SYLLABLES['bb'])}"
    texts += [texts[1].upper(), long_text]
    predictions_df = language.identify_languages(make_documents(spark, texts), model)
    expected = [reference_posteriors(text) for text in texts]
    assert collect_in_id_order(predictions_df, "lang_pred") == [
        max(probs, key=probs.get) for probs in expected
    ]
    expected_scores = [max(probs.values()) for probs in expected]
    assert collect_in_id_order(predictions_df, "score") == pytest.approx(
        expected_scores, abs=1e-4
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    rows = queries.language_predictions(spark, sample_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(labels)
        and sum(held_out_correct) >= 0.98 * len(held_out_correct) > 100
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_by_id = dict(
        spark.range(20).selectExpr("id", "crc32(string(id)) % 5 = 0").collect()
    )
    rows = [
        (n, "zö ñu", "hidden") if is_held_out else (n, "ba de", "seen")
        for n, is_held_out in held_out_by_id.items()
    ]
    predictions_df = queries.language_predictions(
        spark, write_data_folder(tmp_path, "documents", rows)
    )
    assert any(held_out_by_id.values())
    assert values(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (*item, "seen") for item in held_out_by_id.items()
    ]


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, "漢字だけ", generate_text(5, 30, SYLLABLES["bb"])]
        )
    )
    predictions_df = language.identify_languages(docs_df, model)
    assert values(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (doc_id, 0) for doc_id in (0, 1, 2, 8)
    ]
    assert collect_in_id_order(predictions_df, "score")[-2:] == pytest.approx([0, 1])
    filtered_df = language.filter_by_language_score(
        docs_df.union(docs_df).filter("doc_id < 3 OR doc_id > 7"), model
    )
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        11,
        11,
    ]


def test_ties_break_alphabetically_and_training_skips_languages_without_letters(spark):
    rows = [(1, "same", "y"), (2, "same", "x"), (3, "123", "a"), (4, None, "a")]
    docs_df = make_dataframe(spark, "documents", rows)
    predictions_df = language.identify_languages(
        docs_df.filter("doc_id < 3"), language.train_language_model(docs_df)
    )
    assert values(predictions_df, "lang_pred", "score") == [("x", 0.5)] * 2


def test_empty_model_drops_only_texts_without_letters(spark):
    docs_df = make_documents(spark, ["words", "123", None])
    empty_model = language.train_language_model(docs_df)
    assert (
        values(language.identify_languages(docs_df, empty_model), "lang_pred")
        == ["und"] * 3
    )
    assert values(language.filter_by_language_score(docs_df, empty_model), "text") == [
        "words"
    ]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="hash bits"):
        language.train_language_model(
            make_dataframe(spark, "documents", LABELLED_DOCUMENTS), hash_bits=23
        )
