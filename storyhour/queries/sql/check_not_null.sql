SELECT column_name, session_id, partition_dt
FROM (
    SELECT *,
        unnest(['session_id', 'child_id', 'minutes_read', 'checked_in_at', 'checked_out_at'])
            AS column_name,
        unnest([session_id IS NULL, child_id IS NULL, minutes_read IS NULL,
                checked_in_at IS NULL, checked_out_at IS NULL]) AS is_missing
    FROM $fact_sessions
)
WHERE is_missing
