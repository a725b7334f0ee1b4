SELECT event_id, session_id, checked_in_at, checked_out_at, partition_dt,
    CASE WHEN checked_in_at || checked_out_at IS NULL THEN 'missing_time'
         WHEN ended_at - started_at IS NULL THEN 'unreadable_time'
         WHEN NOT is_valid THEN 'checkout_before_checkin'
         WHEN session_id IS NULL THEN 'null_session_id'
         WHEN event_id = first_value(event_id) OVER versions THEN 'redelivered'
         ELSE 'superseded' END AS reason
FROM (SELECT *, (started_at <= ended_at) IS TRUE AS is_valid FROM $flat_events)
WHERE event_type = 'checkout'
WINDOW versions AS (
    PARTITION BY session_id, is_valid
    ORDER BY ended_at DESC, event_id DESC NULLS LAST, partition_dt,
        child_id DESC NULLS LAST, branch_id DESC NULLS LAST, librarian_id DESC NULLS LAST,
        started_at DESC, minutes DESC NULLS LAST, by_timer DESC NULLS LAST,
        client_id DESC NULLS LAST, parish DESC NULLS LAST, date_of_birth DESC NULLS LAST,
        source_system DESC NULLS LAST, schema_version DESC NULLS LAST
)
QUALIFY NOT is_valid OR row_number() OVER versions > 1
