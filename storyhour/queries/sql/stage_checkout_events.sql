SELECT event_id, session_id, child_id, branch_id, librarian_id, checked_in_at, checked_out_at,
    minutes AS minutes_read, by_timer IS TRUE AS is_auto_checkout,
    client_id, source_system, schema_version, books, partition_dt
FROM $flat_events
WHERE event_type = 'checkout' AND checked_in_at <= checked_out_at
