SELECT event_id, session_id, started_at AS checked_in_at, ended_at AS checked_out_at, partition_dt
FROM $flat_events
WHERE event_type = 'checkout' AND started_at > ended_at
