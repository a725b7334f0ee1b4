"""Predict a book's genre from the words in its title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    expr,
    lit,
    regexp_extract_all,
)

from storyhour.functions.text import normal_title
from storyhour.operators.relational import join_lookup


def impute_genres(books: DataFrame) -> DataFrame:
    """Predict every book's genre, holding out 25% of the labelled books for evaluation.

    ``role`` is 'missing' for a book without a genre, and otherwise 'test' or 'train'. Keys are
    hashes, so those starting with 0 to 3 form a deterministic, pseudorandom 25% sample.
    """
    role_sql = """
        CASE WHEN book_genre IS NULL THEN 'missing'
             WHEN book_key < '4' THEN 'test'
             ELSE 'train'
        END"""
    dataset = books.withColumn("role", expr(role_sql))
    predictions = predict_genres(dataset, dataset.filter("role = 'train'"))
    return predictions.select("book_key", "role", "book_genre", "predicted_genre")


def fit_word_votes(train_books: DataFrame) -> DataFrame:
    """Compute the most frequent genre and a vote weight for each title word.

    The weight is the squared share of books containing the word that have that genre, which
    downweights words common to all genres. Adding one to the denominator downweights rare words.
    """
    word_counts = (
        _words(train_books).groupBy("word", "book_genre").agg(expr("count(*) AS books"))
    )
    return word_counts.groupBy("word").agg(
        expr("min(struct(-books, book_genre)).book_genre AS genre"),
        expr("bigint(1e9 * pow(max(books) / (sum(books) + 1), 2)) AS weight"),
    )


def predict_genres(books: DataFrame, train_books: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` using a weighted vote of title words, fitted on ``train_books``.

    Titles with no words in the training vocabulary fall back to the most frequent genre.
    """
    predictions = (
        join_lookup(_words(books), fit_word_votes(train_books), ["word"], "inner")
        .groupBy("book_key", "genre")
        .agg(expr("sum(weight) AS votes"))
        .groupBy("book_key")
        .agg(expr("min(struct(-votes, genre)).genre AS predicted_genre"))
    )
    genre_counts = train_books.groupBy("book_genre").agg(expr("count(*) AS books"))
    fallback_genre = genre_counts.agg(
        expr("min(struct(-books, book_genre)).book_genre")
    ).scalar()
    return books.join(predictions, "book_key", "left").withColumn(
        "predicted_genre", coalesce("predicted_genre", fallback_genre)
    )


def _words(books: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        normal_title("book_title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return books.withColumn("word", explode(array_distinct(words)))
