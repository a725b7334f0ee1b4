"""Test each pipeline stage on injected edge cases, and every query on empty tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from storyhour.llm import queries
from storyhour.sources.scratch import materialize
from tests.llm.support import (
    SCHEMAS,
    write_data_folder,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

# Synthetic email address, not real PII.
EMAIL_ADDRESS = "jo.doe@mail.example.com"
SYLLABLES = {"aa": "ba de ki lo mu", "bb": "zö ñu wy qé fi"}
CLEAN_DOCUMENTS = [
    (
        doc_id,
        generate_text(doc_id, 500, SYLLABLES[lang]),
        lang,
        f"source{doc_id % 3}",
        None,
    )
    for doc_id, lang in enumerate([*SYLLABLES] * 15)
]
INJECTED_DOCUMENTS = [
    (40, None, "aa", "source0"),
    (41, "1234 !!!", "aa", "source0"),
    (42, "漢字だけ", None, "source0"),
    (43, CLEAN_DOCUMENTS[0][1], "aa", "source1"),
    (44, f"{CLEAN_DOCUMENTS[1][1]} zö", "bb", None),
    CLEAN_DOCUMENTS[2],
    (45, f"{generate_text(45, 50, SYLLABLES['aa'])} {EMAIL_ADDRESS}", None, None, 0),
]


def test_each_stage_transforms_previous_stage_output(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", CLEAN_DOCUMENTS + INJECTED_DOCUMENTS)
    )
    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], ""), name))
    (
        _,
        language_filtered_df,
        deduplicated_df,
        pseudonymized_df,
        mixed_df,
        tokenized_df,
    ) = outputs
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    assert values(language_filtered_df, "doc_id") == sorted([*range(30), 2, 43, 44, 45])
    assert values(deduplicated_df, "doc_id") == [*range(30), 45]
    *unchanged, (_, text, _, _, n_chars) = values(
        pseudonymized_df, *SCHEMAS["documents"].names
    )
    assert (
        unchanged == CLEAN_DOCUMENTS
        and EMAIL_ADDRESS not in text
        and "@" in text
        and n_chars == len(text)
    )
    assert Counter(values(mixed_df, "source")) == {
        "source0": 20,
        "source1": 17,
        "source2": 8,
        None: 2,
    }
    assert values(tokenized_df, "doc_id", "round_trips") == [
        (doc_id, True) for doc_id in values(mixed_df, "doc_id")
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.license_findings,
        queries.language_predictions,
        queries.token_digests,
        queries.archived_pages,
        queries.nearest_vectors,
        queries.surrogate_texts,
        queries.url_verdicts,
        queries.source_mix,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_input(spark, tmp_path, query):
    for table_name in SCHEMAS:
        write_data_folder(tmp_path, table_name, [])
    assert query(spark, str(tmp_path)).collect() == []
