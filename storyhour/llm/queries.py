"""Queries that run each operator on a full table in a data directory, with production settings.

Queries expressible in SQL are followed by a DuckDB reference query that the tests compare against.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from storyhour.llm import (
    bit_sliced,
    bpe,
    language,
    licenses,
    mixing,
    pii,
    simhash,
    warc,
)
from storyhour.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from storyhour.sources.scratch import materialize, create_scratch_folder

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.storyhour.surrogate.secret"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The public default is only safe for sample data."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "sample data only")


def load_default_vocabulary() -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from TOKENIZER_DIR."""
    return bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of total words, with source weights 5, 2, 1, 5, ... and up to two epochs."""
    return mixing.plan_mix(
        docs, lambda _: cycle((5, 2, 1)), total_share=1.5, max_epochs=2
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id, at Hamming distance <= 4."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions and its name, notice and grant labels."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "named", expr("filter(matches, m -> m.kind = 'name')")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.first_word) AS first_word",
        "array_max(named.first_word) AS last_word",
        "array_join(sort_array(array_distinct(named.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


LICENSE_NAMES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), named AS (
        SELECT doc_id, words, [hit FOR hit IN [
            {place: i, label: CASE
                WHEN words[i + 1:i + 4] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                WHEN words[i + 1:i + 2] = ['apache', 'license'] THEN 'apache'
                WHEN words[i + 1:i + 2] = ['cc', 'by'] THEN 'cc-by'
                WHEN words[i + 1:i + 2] = ['mit', 'license'] THEN 'mit' END}
            FOR i IN range(len(words))] IF hit.label IS NOT NULL] AS hits
        FROM split
    )
    SELECT doc_id, len(words) AS n_words, len(hits) AS n_base,
           hits[1].place AS first_word, hits[-1].place AS last_word,
           coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ','), '')
               AS base_labels
    FROM named"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training.

    Rows with a null id are in neither split: they get a prediction but are not used for training.
    """
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, load_default_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read them back through the capture index."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(pages, archive_dir, datetime.now(timezone.utc))
    return warc.read_captures(pages, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    referring AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END refers_to
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referring"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th id, return the top 20 other vectors by quantized inner product."""
    vectors = bit_sliced.quantize(read_table(spark, data_dir, "embeddings"))
    index = materialize(bit_sliced.build_index(vectors), "bit-slices")
    return bit_sliced.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
           AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the replacements applied."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymize_pii(docs, get_surrogate_key(spark)).selectExpr(
        "doc_id", "text", "bigint(size(replacements)) AS n_replaced", "replacements"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_RULES_SQL = """
    WITH rules(host, path) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
    ), urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT *, (
        SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || urls.host, '.' || r.host) AND starts_with(urls.path, r.path)
    ) AS rule
    FROM urls"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocated word count in the default mix, with its source's target."""
    return plan_default_mix(read_table(spark, data_dir, "documents")).documents
