WITH months AS (
    SELECT child_id,
        date_trunc('month', checked_in_at)::timestamp AS score_month,
        last(parish ORDER BY checked_in_at, session_id) FILTER (parish IS NOT NULL) AS sent_parish,
        last(date_of_birth ORDER BY checked_in_at, session_id)
            FILTER (date_of_birth IS NOT NULL) AS sent_birth,
        count(DISTINCT checked_in_at::date) AS visit_days,
        count(DISTINCT session_id) AS total_sessions,
        count(DISTINCT session_id) FILTER (book_key IS NOT NULL) AS sessions_with_books,
        count(book_key) AS total_books,
        count(DISTINCT book_genre) AS genre_count
    FROM $winning_checkouts
    LEFT JOIN (SELECT session_id, book_key FROM $session_books_deduped) USING (session_id)
    LEFT JOIN $dim_books USING (book_key)
    WHERE session_id IS NOT NULL AND child_id IS NOT NULL
    GROUP BY ALL
),
weighted AS (
    SELECT child_id,
        ifnull(sent_parish, listed_parish) AS parish,
        ifnull(sent_birth, listed_birth) AS date_of_birth,
        months.* EXCLUDE (child_id, sent_parish, sent_birth),
        sessions_with_books / total_sessions AS completeness_ratio,
        [40, 30, 20, 10] AS weights
    FROM months
    LEFT JOIN (
        SELECT child_id, max(parish) AS listed_parish, max(date_of_birth) AS listed_birth
        FROM children_dim GROUP BY ALL
    ) USING (child_id)
)
SELECT * EXCLUDE (weights, sessions_with_books, score_month), score_month FROM $scored
