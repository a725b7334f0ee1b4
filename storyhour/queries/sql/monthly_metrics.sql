SELECT *, sessions_with_books / greatest(total_sessions, 1) AS completeness_ratio
FROM (
    SELECT child_id,
        ifnull(checkout.parish, listing.parish) AS parish,
        ifnull(checkout.date_of_birth, listing.date_of_birth) AS date_of_birth,
        date_trunc('month', checked_in_at)::timestamp AS score_month,
        count(DISTINCT checked_in_at::date) AS visit_days,
        count(DISTINCT session_id) AS total_sessions,
        count(DISTINCT session_id) FILTER (book_key IS NOT NULL) AS sessions_with_books,
        count(book_key) AS total_books,
        count(DISTINCT book_genre) AS genre_count
    FROM $stage_checkouts AS checkout
    LEFT JOIN children_dim AS listing USING (child_id)
    LEFT JOIN (SELECT session_id, book_key FROM $fact_session_books) USING (session_id)
    LEFT JOIN $dim_books USING (book_key)
    GROUP BY ALL
)
