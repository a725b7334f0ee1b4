"""Streaming job that maintains the book bridge table and the book dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from storyhour.operators.staging import IS_CHECKOUT, stage_checkout_events
from storyhour.operators.star import fact_session_books
from storyhour.plans.merges import book_table, merge_books
from storyhour.session import run_concurrently
from storyhour.sources import schemas
from storyhour.sources.tables import LoadLog
from storyhour.streaming.job import StreamJob


class BookTables(StreamJob):
    """Append each batch's book entries to the bridge, and merge its books into the dimension."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.books = book_table(spark, f"{folder}/dim_books")
        self.bridge = LoadLog(
            spark,
            f"{folder}/fact_session_books",
            schemas.FACT_SESSION_BOOKS,
            "partition_dt",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.filter(IS_CHECKOUT)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.bridge.append(
                fact_session_books(stage_checkout_events(batch)), batch_id
            ),
            lambda: merge_books(self.books, batch, batch_id),
        )

    def book_usage(self) -> DataFrame:
        """Return each stored book with its bridge row count and distinct session count."""
        session_books = self.bridge.read()
        usage = session_books.groupBy("book_key").agg(
            expr("count(*) AS bridge_rows"),
            expr("count(DISTINCT session_id) AS sessions"),
        )
        return self.books.read().join(usage, "book_key", "left").fillna(0)
