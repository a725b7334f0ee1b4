"""Fuzzy matching of manually entered book titles that differ only by typos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from storyhour.functions.text import normal_title
from storyhour.operators.components import connected_components
from storyhour.operators.relational import expand_ranges, join_lookup, union_all
from storyhour.sources.scratch import materialize


def cluster_title_variants(books: DataFrame) -> DataFrame:
    """Cluster books whose titles are connected by single-character edits, as merge candidates.

    ``cluster_key`` is the minimum key in the cluster. A book without variants is its own cluster.
    """
    title = normal_title("book_title").alias("title")
    titles = materialize(books.select("book_key", title), "titles")
    components = connected_components(find_single_edit_edges(titles)).toDF(
        "book_key", "cluster_key"
    )
    cluster_sizes = components.groupBy("cluster_key").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    members = titles.join(components, "book_key", "left").selectExpr(
        "book_key", "coalesce(cluster_key, book_key) AS cluster_key"
    )
    return join_lookup(members, cluster_sizes, ["cluster_key"]).fillna(
        {"cluster_size": 1}
    )


def find_single_edit_edges(titles: DataFrame) -> DataFrame:
    """Return enough edges between book keys to connect all titles at edit distance 1.

    To avoid pairwise comparison, every single-character deletion of each title is hashed. If a
    deletion variant equals another book's full title, the two differ by an insertion. Titles
    with the same variant at the same position differ by a substitution, and each is linked to
    the minimum key among them rather than to all of them.
    """
    # A book's key is the MD5 of its title, so a variant's hash can be joined against book keys.
    deletion_expr = "concat(left(title, place - 1), substring(title, place + 1))"
    positions = expand_ranges(titles, "1", "length(title)", "place").withColumn(
        "place", expr("int(place)")
    )
    variants = positions.selectExpr(
        "book_key", "place", f"unhex(md5({deletion_expr})) AS rest"
    )
    title_hashes = titles.selectExpr("unhex(book_key) AS rest", "book_key AS other_key")
    # Nearly all hashes are unique. Counting them without their book keys filters those out cheaply.
    counts = (
        variants.select("rest")
        .union(title_hashes.select("rest"))
        .groupBy("rest")
        .count()
    )
    shared_hashes = materialize(counts.filter("count > 1"), "shared-rests")
    matches = materialize(
        join_lookup(variants, shared_hashes, ["rest"], "left_semi"), "matching-rests"
    )
    min_keys = matches.groupBy("rest", "place").agg(expr("min(book_key) AS other_key"))
    insertions = join_lookup(matches, title_hashes, ["rest"], "inner")
    substitutions = join_lookup(matches, min_keys, ["rest", "place"], "inner")
    return union_all([insertions, substitutions]).select("book_key", "other_key")
