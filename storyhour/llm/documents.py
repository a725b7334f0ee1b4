"""Schema conventions for document tables, and helpers to key, pack and deduplicate their rows.

A table must have ``doc_id`` and ``text`` columns. Both are nullable, and duplicate ids and rows are
allowed. Other columns may have any name: operators pack the input row into a struct to avoid name
collisions, and a result column replaces an input column of the same name. Operators that work on
characters decode invalid UTF-8 as U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from storyhour.operators.relational import first_per_group


def document_key(*label_cols: str) -> Column:
    """Build a compact key from a row's id, text and ``label_cols`` that sorts by id, nulls last.

    Operators work on narrow tables that use this join key, so texts are shuffled at most once.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64("text", *label_cols).alias("content"),
    )


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``columns`` as working columns."""
    working_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_rows(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing or appending ``result_cols`` by name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return packed_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(docs: DataFrame, *label_cols: str) -> DataFrame:
    """Return one packed ``row`` per document ``key``, breaking ties deterministically."""
    tiebreaker = to_json(col("row").dropFields("text"))
    keyed_df = packed(docs, key=document_key(*label_cols))
    # Make the key's fields nullable, as they are in a stored key. Otherwise, joining the two casts
    # this key, which loses its partitioning and shuffles the texts a second time.
    nullable_key = col("key").cast(keyed_df.schema["key"].dataType.simpleString())
    return first_per_group(
        keyed_df.withColumn("key", nullable_key), ["key"], [tiebreaker]
    )
