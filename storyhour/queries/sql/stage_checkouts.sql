SELECT event_id, session_id, child_id, branch_id, librarian_id,
    started_at AS checked_in_at, ended_at AS checked_out_at,
    minutes AS minutes_read, by_timer AS is_auto_checkout,
    client_id, parish, date_of_birth, source_system, schema_version, partition_dt
FROM $flat_events
WHERE event_type = 'checkout' AND started_at <= ended_at
