SELECT event_id, session_id, checked_in_at, checked_out_at, partition_dt,
    if(checked_in_at <= checked_out_at, 'text', 'parsed') AS kept_by,
    ifnull(len(books), 0)::integer AS book_entries
FROM $flat_events
WHERE event_type = 'checkout'
    AND (checked_in_at <= checked_out_at) != ifnull(started_at <= ended_at, false)
