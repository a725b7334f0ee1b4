"""Visit days, sessions, books and genres per child and check-in month.

Each checkout delivery is joined to its session's book count and small set of genres, then
aggregated. Distinct days are counted with a bitmask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from storyhour.functions.dates import month_start
from storyhour.functions.packing import pack_book_key, pack_id, unpack_id
from storyhour.operators.relational import join_lookup, union_all

PROFILE_FIELDS = ("parish", "date_of_birth")
# Unique key of a score row. A child whose profile changes within a month has several rows.
SCORE_KEY = ("child_id", *PROFILE_FIELDS, "score_month")
CHILD_MONTH_KEY = ("child_id", "score_month")

_LISTED_ALIASES = {field: f"listed_{field}" for field in PROFILE_FIELDS}
_COLLECT_GENRES_SQL = "sort_array(collect_set(book_genre)) AS genres"
_MERGE_GENRES_SQL = "array_distinct(flatten(collect_set(genres))) AS genres"


def monthly_metrics(
    checkouts: DataFrame,
    children: DataFrame,
    session_books: DataFrame,
    books: DataFrame,
) -> DataFrame:
    """Compute the published metrics, filling null checkout profile fields from the registry.

    ``total_books`` counts every combination of delivery, registry row and bridge row: a session
    with b books that was delivered k times adds k * k * b. This join fan-out is computed by
    multiplying counts and is never materialized.

    Visits are aggregated by their source profile, and only those subtotals are filled. This avoids
    joining every session of a shared placeholder id to every one of its registry rows.
    """
    packed_ids = {name: pack_id(name) for name in ("session_id", "child_id")}
    deliveries = checkouts.withColumns(
        {**packed_ids, "checked_in_at": expr("date(checked_in_at)")}
    )
    entries = _with_genres(
        session_books.withColumn("session_id", packed_ids["session_id"]), books
    )
    visits = _aggregate_deliveries(
        join_lookup(
            deliveries, _aggregate_sessions(deliveries, entries), ["session_id"]
        )
    )
    # Filling nulls can merge several profiles of the same sessions, so deduplicate their counts.
    distinct_parts = "array_distinct(flatten(collect_list(parts)))"
    totals = (
        _fill_missing_profile_fields(
            _compute_subtotals(visits),
            children.withColumn("child_id", packed_ids["child_id"]),
        )
        .groupBy(*SCORE_KEY)
        .agg(
            expr("bit_or(days) AS days"),
            expr(
                f"aggregate({distinct_parts}, 0L, (n, part) -> n + part.sessions) AS sessions"
            ),
            expr(
                f"aggregate({distinct_parts}, 0L, (n, part) -> n + part.with_books) AS with_books"
            ),
            expr("sum(books * coalesce(listings, 1)) AS books"),
            expr(_MERGE_GENRES_SQL),
        )
    )
    return _select_metrics(totals.withColumn("child_id", unpack_id("child_id")))


def compute_deduped_monthly_metrics(
    sessions: DataFrame, children: DataFrame, session_books: DataFrame, books: DataFrame
) -> DataFrame:
    """Compute one metrics row per child and month, counting each session and book once.

    ``sessions`` must be deduplicated and include ``parish`` and ``date_of_birth``. Each field takes
    its latest non-null value in the month, falling back to the registry.
    """
    # The maximum struct comes from the latest session in which the field is non-null.
    latest_fields = [
        expr(
            f"max(if({name} IS NULL, NULL, struct(checked_in_at, session_id, {name}))) {name}"
        )
        for name in PROFILE_FIELDS
    ]
    visits = _with_date_columns(sessions.dropna(subset=["session_id", "child_id"]))
    book_stats = _aggregate_session_books(
        session_books.select("session_id", "book_key").distinct(), books
    )
    with_books = join_lookup(visits, book_stats, ["session_id"])
    totals = with_books.groupBy(*CHILD_MONTH_KEY).agg(
        *latest_fields, *_metric_aggregations()
    )
    registry = children.groupBy("child_id").agg(
        *[F.max(field).alias(alias) for field, alias in _LISTED_ALIASES.items()]
    )
    profile = {
        name: coalesce(f"{name}.{name}", alias)
        for name, alias in _LISTED_ALIASES.items()
    }
    return _select_metrics(
        join_lookup(totals, registry, ["child_id"]).withColumns(profile)
    )


def _with_date_columns(checkouts: DataFrame) -> DataFrame:
    """Add the check-in month, a ``days`` bitmask for the check-in day, and a ``copies`` count."""
    day_bit = expr("shiftleft(1L, dayofmonth(date(checked_in_at)))")
    return checkouts.withColumns(
        {"score_month": month_start("checked_in_at"), "days": day_bit, "copies": lit(1)}
    )


def _aggregate_sessions(deliveries: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate books and genres per session, counting ``deliveries`` if all share a score key."""
    key_hash = "xxhash64(child_id IS NULL, child_id, parish IS NULL, parish, date_of_birth, score_month)"
    delivery_keys = _with_date_columns(deliveries).selectExpr(
        "session_id", f"{key_hash} AS sent_under"
    )
    return (
        union_all([delivery_keys, entries])
        .groupBy("session_id")
        .agg(
            expr("nullif(count_if(sent_under IS NULL), 0) AS books"),
            expr(_COLLECT_GENRES_SQL),
            expr(
                "if(min(sent_under) = max(sent_under), count(sent_under), NULL) AS deliveries"
            ),
        )
    )


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries by score key, keeping each multi-key ``split_session`` separate.

    Sessions with the same delivery count are grouped, so dividing by it counts each session once.
    """
    split_session = expr("if(deliveries IS NULL, session_id, NULL) AS split_session")
    totals = (
        _with_date_columns(deliveries)
        .groupBy(*SCORE_KEY, "deliveries", split_session)
        .agg(*_metric_aggregations())
    )
    delivery_count = "coalesce(deliveries, greatest(sessions, 1))"
    counts = {
        name: expr(f"{name} DIV {delivery_count}")
        for name in ("sessions", "with_books")
    }
    return totals.withColumns(counts)


def _compute_subtotals(visits: DataFrame) -> DataFrame:
    """Return one row per source score key, with its partial session counts in ``parts``.

    Sessions in a part share ``sent_as``, a hash of all the profiles each was delivered with.
    """
    profile_hash = "xxhash64(parish IS NULL, parish, date_of_birth)"
    # Visits are pre-aggregated by profile, so even a placeholder id has few rows. Partitioning by
    # child alone lets the registry join and all later aggregations reuse this shuffle.
    window_spec = f"""
        PARTITION BY child_id
        ORDER BY score_month, split_session, deliveries, if(split_session IS NULL, {profile_hash}, NULL)
        RANGE BETWEEN CURRENT ROW AND CURRENT ROW"""
    shared_aggs = [
        expr("bit_or(days) AS days"),
        expr("sum(books) AS books"),
        expr(_MERGE_GENRES_SQL),
    ]
    return (
        visits.selectExpr(
            "*", f"bit_xor({profile_hash}) OVER ({window_spec}) AS sent_as"
        )
        .groupBy(*SCORE_KEY, "sent_as")
        .agg(
            *shared_aggs,
            expr("sum(sessions) AS sessions"),
            expr("sum(with_books) AS with_books"),
        )
        .groupBy(*SCORE_KEY)
        .agg(
            *shared_aggs,
            expr("collect_list(struct(sent_as, sessions, with_books)) AS parts"),
        )
    )


def _with_genres(session_books: DataFrame, books: DataFrame) -> DataFrame:
    join_key = pack_book_key("book_key").alias("book_key")
    entries = session_books.filter("session_id IS NOT NULL").select(
        "session_id", join_key
    )
    return join_lookup(
        entries, books.select(join_key, "book_genre"), ["book_key"], nulls_match=True
    )


def _aggregate_session_books(session_books: DataFrame, books: DataFrame) -> DataFrame:
    entries = _with_genres(session_books, books)
    return entries.groupBy("session_id").agg(
        expr("count(*) AS books"), expr(_COLLECT_GENRES_SQL)
    )


def _metric_aggregations() -> list[Column]:
    return [
        expr("bit_or(days) AS days"),
        expr("count(session_id) AS sessions"),
        expr("count(books) AS with_books"),
        expr("sum(zeroifnull(books) * copies) AS books"),
        expr(_MERGE_GENRES_SQL),
    ]


def _fill_missing_profile_fields(
    subtotals: DataFrame, children: DataFrame
) -> DataFrame:
    """Fill each subtotal's null profile fields from the registry.

    Emits one row per distinct combination of fill values, with its registry row count in ``listings``.
    """
    parish_column, birth_column = _LISTED_ALIASES.values()
    # ``gap`` is a bitmask with one bit per null profile field.
    null_conditions = {
        parish_column: expr("gap & 1 = 1"),
        birth_column: expr("gap & 2 = 2"),
    }
    fill_struct = f"struct({parish_column}, {birth_column}, listings)"
    fills_by_mask = ", ".join(
        f"collect_list(if(gap = {mask}, {fill_struct}, NULL))" for mask in range(4)
    )
    # Explode profiles across the four masks only after their last shuffle.
    profiles = (
        children.withColumnsRenamed(_LISTED_ALIASES)
        .groupBy("child_id", parish_column, birth_column)
        .count()
    )
    fill_values = (
        profiles.repartition("child_id")
        .withColumn("gap", expr("explode(sequence(0, 3))"))
        .withColumns(
            {
                name: when(is_missing, col(name))
                for name, is_missing in null_conditions.items()
            }
        )
        .groupBy("child_id", "gap", parish_column, birth_column)
        .agg(expr("sum(count) AS listings"))
        .groupBy("child_id")
        .agg(expr(f"array({fills_by_mask}) AS fillings"))
    )
    null_mask = "int(parish IS NULL) + 2 * int(date_of_birth IS NULL)"
    joined = subtotals.join(fill_values, "child_id", "left")
    exploded = joined.selectExpr(
        *subtotals.columns, f"explode_outer(fillings[{null_mask}]) AS filling"
    )
    profile = {
        field: coalesce(field, alias) for field, alias in _LISTED_ALIASES.items()
    }
    return exploded.select(*subtotals.columns, "filling.*").withColumns(profile)


def _select_metrics(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        *SCORE_KEY,
        "bigint(bit_count(days)) AS visit_days",
        "sessions AS total_sessions",
        "with_books AS sessions_with_books",
        "books AS total_books",
        "bigint(size(genres)) AS genre_count",
        "with_books / greatest(sessions, 1) AS completeness_ratio",
    )
