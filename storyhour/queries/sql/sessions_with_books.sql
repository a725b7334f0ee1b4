SELECT visit.session_id, visit.child_id, visit.branch_id, visit.checked_in_at, visit.minutes_read,
    visit.partition_dt, book_key, book_title, book_genre
FROM $fact_sessions AS visit
LEFT JOIN $fact_session_books USING (session_id)
LEFT JOIN $dim_books USING (book_key)
