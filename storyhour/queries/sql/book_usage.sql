SELECT book_key, book_title, book_genre,
    count(*) AS bridge_rows, count(DISTINCT session_id) AS sessions
FROM $dim_books JOIN $fact_session_books USING (book_key)
GROUP BY ALL
