SELECT month, parish,
    row_number() OVER (
        PARTITION BY month, parish ORDER BY readers DESC, sessions DESC, book_key
    )::integer AS book_rank,
    book_key, book_title, book_genre, readers, sessions
FROM (
    SELECT partition_dt[:7] AS month, parish, book_key,
        count(DISTINCT child_id) AS readers, count(DISTINCT session_id) AS sessions
    FROM $fact_session_books
    LEFT JOIN $branch_regions USING (branch_id)
    WHERE child_id IS NOT NULL
    GROUP BY ALL
)
JOIN $dim_books USING (book_key)
QUALIFY book_rank <= 10
