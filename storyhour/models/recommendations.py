"""Recommend unread books to each reader.

Children mostly read within a few genres. The probability that a child picks a book is modelled as
their preference for its genre times the book's share of that genre's readers. The ranking within a
genre is therefore the same for every child, which avoids scoring the whole catalogue per child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, expr

from storyhour.operators.relational import (
    expand_ranges,
    join_lookup,
    with_row_number,
    top_n_per_group,
)
from storyhour.sources.scratch import materialize


def recommend_books(
    session_books: DataFrame, books: DataFrame, top_n: int = 10, prior_books: int = 3
) -> DataFrame:
    """Return the ``top_n`` highest-scoring unread books per reader, or all of them if fewer.

    Genre preferences are smoothed towards the programme-wide distribution, with a prior weight of
    ``prior_books``.
    """
    child_books = (
        session_books.filter("child_id IS NOT NULL")
        .select("child_id", "book_key")
        .distinct()
    )
    genres = books.selectExpr("book_key", "coalesce(book_genre, '') AS genre")
    history = materialize(
        join_lookup(child_books, genres, ["book_key"], "inner"), "reading-history"
    )
    book_ranks = materialize(_rank_books_by_genre(history), "shelves")
    read_counts = (
        _expand_genre_groups(history)
        .groupBy("child_id", "shelf")
        .agg(expr("count(*) AS books_read"))
    )

    # A child has read at most books_read books in a group, so its top books_read + top_n include
    # the best unread ones. The candidate set is therefore complete and linear in the history size.
    candidate_ranks = expand_ranges(
        read_counts, "1", f"books_read + {top_n:d}", "place"
    )
    candidates = join_lookup(
        candidate_ranks, book_ranks, ["shelf", "place"], "inner", nulls_match=True
    )
    score_sql = f"if(shelf IS NULL, 0, books_read * genre_share) + {prior_books:d} * overall_share"
    scored = candidates.selectExpr(
        "child_id", "book_key", f"{score_sql} AS chance", "false AS is_read"
    )
    unread = (
        scored.union(history.selectExpr("child_id", "book_key", "NULL", "true"))
        .groupBy("child_id", "book_key")
        .agg(expr("max(chance) AS chance"), expr("any(is_read) AS is_read"))
        .filter("NOT is_read")
    )
    order_by = [desc("chance"), asc("book_key")]
    recommendations = top_n_per_group(
        unread, ["child_id"], order_by, top_n, "suggestion_rank"
    )
    return recommendations.select("child_id", "suggestion_rank", "book_key")


def _expand_genre_groups(df: DataFrame) -> DataFrame:
    """Emit each row twice: with ``shelf`` set to its genre, and to null for the all-genres group."""
    return df.withColumn("shelf", expr("explode(array(genre, NULL))"))


def _rank_books_by_genre(history: DataFrame) -> DataFrame:
    """Rank books by reader count and compute their share of readers, per genre and overall."""
    reader_counts = history.groupBy("genre", "book_key").agg(
        expr("count(*) AS readers")
    )
    genre_totals = history.groupBy("genre").agg(expr("count(*) AS genre_readers"))
    order_by = [desc("readers"), asc("book_key")]
    ranked = with_row_number(
        _expand_genre_groups(reader_counts), ["shelf"], order_by, "place"
    )
    return join_lookup(ranked, genre_totals, ["genre"]).select(
        "shelf",
        "place",
        "book_key",
        expr("readers / genre_readers AS genre_share"),
        (col("readers") / history.agg(count("*")).scalar()).alias("overall_share"),
    )
