SELECT partition_dt,
    count(*) AS raw_events,
    count(*) FILTER (event_type = 'checkout') AS raw_checkout_events,
    count(*) FILTER (event_type = 'checkin') AS raw_checkin_events,
    count(*) - count(COLUMNS('event_id|session_id|branch_id|checked_.*|minutes_read'))
        AS "missing_\0"
FROM $flat_events
GROUP BY partition_dt
ORDER BY partition_dt DESC
