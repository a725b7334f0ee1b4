WITH sessions AS $fact_sessions, bridge AS $fact_session_books
SELECT partition_dt,
    count(*) AS bronze_checkout_events,
    (SELECT count(DISTINCT session_id) FROM sessions WHERE partition_dt = raw.partition_dt)
        AS silver_sessions,
    count(*) - (SELECT count(session_id) FROM sessions WHERE partition_dt = raw.partition_dt)
        AS events_dropped_in_silver,
    count(*) - count(checked_in_at) AS bronze_missing_checkin_time,
    count(*) - count(checked_out_at) AS bronze_missing_checkout_time,
    count(*) FILTER (checked_in_at > checked_out_at) AS bronze_checkout_before_checkin,
    (SELECT count(*) FROM bridge WHERE partition_dt = raw.partition_dt)
        AS silver_session_book_rows,
    (SELECT count(DISTINCT session_id) FROM bridge WHERE partition_dt = raw.partition_dt)
        AS silver_sessions_with_books
FROM $flat_events AS raw
WHERE event_type = 'checkout'
GROUP BY partition_dt
ORDER BY partition_dt DESC
