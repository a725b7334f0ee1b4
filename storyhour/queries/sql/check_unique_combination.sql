SELECT session_id, book_key, count(*) AS n_records
FROM $fact_session_books
GROUP BY ALL
HAVING n_records > 1
