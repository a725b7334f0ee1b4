"""Pseudonymize PII with keyed surrogates that preserve type, gender, script and format.

Placeholders such as "[EMAIL]" teach a model to emit placeholders and lose entity identity. Instead,
each entity maps to one surrogate across the corpus, regardless of formatting or case (coreference).
Surrogates are unique and never equal a real value detected anywhere in the corpus (distinctness).

Only built-in DataFrame functions are used. Surrogates are assigned on the distinct entities and
joined back as a short list of replacements per document, so the text is shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from storyhour.llm import pii_kinds as kinds
from storyhour.llm.documents import document_key, packed, unpack_rows
from storyhour.operators.relational import (
    first_per_group,
    join_lookup,
    union_all,
    with_columns_evaluated_once,
)
from storyhour.sources.scratch import materialize

CANDIDATES_PER_PASS = 4
MAX_PASSES = 16

_ENTITY_KEY = ["kind", "value"]


def pseudonymize_pii(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII throughout ``text`` and add a ``replacements`` array of ``kind`` and ``surrogate``.

    See ``pii_kinds`` for the supported kinds. Names are detected by a preceding title or a known
    given name, then replaced everywhere in that document. Null texts and texts without PII are
    unchanged and get an empty array. All rows are preserved, including duplicates.

    The result is deterministic for the same rows and ``secret_key``. The key appears in the query
    plan, so treat plans and event logs as secrets too.
    """
    mentions = materialize(find_mentions(docs), "mentions")
    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEY).distinct(), secret_key)
    formatted_surrogate = kinds.match_format(
        col("body"), col("layout"), col("surrogate")
    )
    edits = (
        join_lookup(mentions, surrogates, _ENTITY_KEY)
        .withColumn("surrogate", concat("prefix", formatted_surrogate))
        .groupBy("key")
        .agg(
            F.max("names").alias("names"),
            expr("sort_array(collect_set(struct(place, kind, surrogate))) AS edits"),
        )
    )
    # Edits grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    docs_with_edits = join_lookup(
        packed(docs, key=document_key()), edits.hint("shuffle_hash"), ["key"]
    )
    segments = split("row.text", _build_mention_pattern(col("names")))
    spliced = zip_with(
        segments,
        "edits.surrogate",
        lambda text, surrogate: concat_ws("", text, surrogate),
    )
    replacements = transform("edits", lambda edit: edit.dropFields("place"))
    return unpack_rows(
        docs_with_edits,
        text=when(isnull("edits"), col("row.text")).otherwise(array_join(spliced, "")),
        replacements=coalesce(replacements, array()),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: document ``key``, index (``place``), ``kind`` and parsed parts.

    Each document's first mention also carries ``names``, a regex alternation of its person names.
    """
    people = array_join(regexp_extract_all("text", lit(kinds.PERSON_PATTERN), 0), "\n")
    docs_with_people = with_columns_evaluated_once(
        docs.select(document_key().alias("key"), "text"), people=people
    )
    full_names = array_join(
        regexp_extract_all("people", lit(kinds.PERSON_PATTERN), 1), " "
    )
    docs_with_names = with_columns_evaluated_once(
        docs_with_people,
        names=array_join(
            sort_array(array_distinct(split(full_names, " ")), False), "|"
        ),
        **{
            kind: array_distinct(regexp_extract_all("people", lit(pattern), 1))
            for kind, pattern in kinds.GIVEN_NAME_PATTERNS.items()
        },
    )
    mentions = transform(
        regexp_extract_all("text", _build_mention_pattern(col("names")), 0),
        lambda mention, index: struct(
            index.alias("place"),
            mention.alias("mention"),
            _classify_mention(mention).alias("kind"),
            when(index == 0, col("names")).alias("names"),
        ),
    )
    prefix = kinds.case_when(
        (col("kind") == kind.name, regexp_extract("mention", f"^(?:{kind.prefix})", 0))
        for kind in kinds.KINDS
        if kind.prefix
    ).otherwise("")
    layout = kinds.case_when(
        (col("kind") == k.name, lit(k.layout)) for k in kinds.KINDS
    )
    return (
        docs_with_names.select("key", inline(mentions))
        .withColumns({"prefix": prefix, "layout": layout})
        .withColumn("body", expr("substr(mention, length(prefix) + 1)"))
        .withColumn("value", kinds.normalize_value(col("body"), col("layout")))
        .drop("mention")
    )


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that is not a real value.

    Each pass generates several candidates per unassigned entity. Each unused candidate is awarded
    to a single entity, and each entity keeps the awarded candidate with the lowest attempt number.
    """
    pending = materialize(entities, "entities")
    reserved = [pending.selectExpr("value AS surrogate", "-1 AS attempt")]
    assigned = []
    for first_attempt in range(
        0, MAX_PASSES * CANDIDATES_PER_PASS, CANDIDATES_PER_PASS
    ):
        candidates = union_all(
            [_generate_candidates(pending, secret_key, first_attempt), *reserved]
        )
        precedence = [asc(column) for column in ("attempt", *_ENTITY_KEY)]
        available = first_per_group(candidates, ["surrogate"], precedence).filter(
            "attempt >= 0"
        )
        selected = first_per_group(available, _ENTITY_KEY, [asc("attempt")]).drop(
            "attempt"
        )
        assigned.append(materialize(selected, "surrogates"))
        reserved.append(assigned[-1].selectExpr("surrogate", "-1 AS attempt"))
        if assigned[-1].count() == pending.count():
            return union_all(assigned)
        pending = materialize(
            pending.join(assigned[-1], _ENTITY_KEY, "left_anti"), "entities"
        )
    raise RuntimeError(
        "the corpus holds nearly every value of some format, leaving no surrogates"
    )


def _generate_candidates(
    entities: DataFrame, secret_key: str, first_attempt: int
) -> DataFrame:
    attempts = explode(
        sequence(lit(first_attempt), lit(first_attempt + CANDIDATES_PER_PASS - 1))
    )
    # Hash twice with the key, as HMAC does, to prevent length extension attacks.
    inner_hash = sha2(concat_ws(" ", lit(secret_key), "kind", "attempt", "value"), 256)
    seeded = with_columns_evaluated_once(
        entities.withColumn("attempt", attempts),
        seed=sha2(concat(lit(secret_key), inner_hash), 256),
    )
    inputs = col("value"), col("seed"), col("attempt")
    surrogate = kinds.case_when(
        (col("kind") == k.name, k.draw(*inputs)) for k in kinds.KINDS
    )
    return seeded.select(*_ENTITY_KEY, "attempt", surrogate.alias("surrogate"))


def _build_mention_pattern(names: Column) -> Column:
    """Build a regex matching all formatted PII kinds and any names detected in the document."""
    formatted_pattern = "|".join(kind.pattern for kind in kinds.FORMATTED_KINDS)
    names_pattern = when(
        names != "", concat(lit("|(?:"), names, lit(r")(?![\p{L}\p{N}])"))
    )
    return concat_ws(
        "", lit(f"{kinds.WORD_START}(?:{formatted_pattern}"), names_pattern, lit(")")
    )


def _classify_mention(mention: Column) -> Column:
    conditions = {
        kind.name: mention.rlike(rf"\A(?:{kind.pattern})\z")
        for kind in kinds.FORMATTED_KINDS
    }
    conditions |= {
        kind: array_contains(kind, mention) for kind in kinds.GIVEN_NAME_PATTERNS
    }
    cases = ((condition, lit(kind)) for kind, condition in conditions.items())
    return kinds.case_when(cases).otherwise(kinds.FAMILY_NAME.name)
