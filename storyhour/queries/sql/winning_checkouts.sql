-- The staged checkout that stands for each session.
SELECT *
FROM $stage_checkouts
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id
    ORDER BY checked_out_at DESC, event_id DESC NULLS LAST, partition_dt,
        child_id DESC NULLS LAST, branch_id DESC NULLS LAST, librarian_id DESC NULLS LAST,
        checked_in_at DESC, minutes_read DESC NULLS LAST, is_auto_checkout DESC NULLS LAST,
        client_id DESC NULLS LAST, parish DESC NULLS LAST, date_of_birth DESC NULLS LAST,
        source_system DESC NULLS LAST, schema_version DESC NULLS LAST
)
