"""Five-stage pipeline that turns raw documents into a weighted, tokenized training corpus.

Each stage processes the full output of the previous stage and is written to Parquet before the
next one reads it. All stages except the last preserve their input columns. This module is part of
``storyhour.llm``, whose operators document how they handle null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from storyhour.llm import bpe, language, mixing, pii, queries, simhash
from storyhour.llm.documents import packed, unpack_rows
from storyhour.sources.scratch import create_scratch_folder, short_lived_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a labeled language."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts."""
    packed_df = packed(docs, doc_id=col("doc_id"), text=col("text"))
    pseudonymized_df = pii.pseudonymize_pii(packed_df, queries.get_surrogate_key(spark))
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = expr(
            "if(size(replacements) > 0, length(text), row.n_chars)"
        )
    return unpack_rows(pseudonymized_df, **updated_columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source approximates its target."""
    return mixing.apply_mix(docs, queries.plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Null text counts as empty."""
    return bpe.encode_and_decode(docs, queries.load_default_vocabulary()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
