SELECT *
FROM $fact_session_books
WHERE session_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id, book_key
    ORDER BY checked_out_at DESC, partition_dt, notes DESC NULLS LAST,
        child_id DESC NULLS LAST, branch_id DESC NULLS LAST, is_auto_checkout DESC
)
