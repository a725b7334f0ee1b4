"""Test helpers for building small synthetic corpora, running SQL and inspecting query plans."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storyhour.session import session_settings

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a a a a a a a a a",
    "ÉCOLE İstanbul ΣΟΦΟΣ no\u00a0break wide\u3000space\x1cseparator\x85next",
    "nul\x00inside 😀 emoji 漢字かな",
    "1234 5678 !!! ???",
    "x" * 50_000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key fingerprint root scan verdict trip result edits names serial size".split()
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate deterministic synthetic text from space-separated syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema order. Missing trailing columns are null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a three-partition DataFrame with the schema of the named input table."""
    return spark.createDataFrame(table(table_name, rows)).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_dataframe(spark, "documents", enumerate(texts))


def collect_in_id_order(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by doc_id."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal columns or require quoting."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b c")]
    )


def write_data_folder(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write one table to the data directory as Parquet and return the directory path."""
    pq.write_table(table(table_name, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, table_name: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in the data directory."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sql))


def count_whole_row_shuffles(df: DataFrame) -> int:
    """Count distinct hash shuffles of the packed `row` column, with broadcast joins disabled."""

    def count_shuffles(node) -> int:
        children = node.children()
        child_shuffles = sum(
            count_shuffles(children.apply(i)) for i in range(children.size())
        )
        is_hash_exchange = node.simpleString(1).startswith("Exchange hashpartitioning")
        return child_shuffles + (
            is_hash_exchange and "row" in node.schema().fieldNames()
        )

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(df.sparkSession, settings):
        return count_shuffles(df.select("*")._jdf.queryExecution().executedPlan())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()
