SELECT dt,
    count(*) FILTER (accepted) AS accepted_events,
    count(*) FILTER (accepted AND (record ->> 'event_type') = 'checkout') AS checkout_events,
    count(DISTINCT record -> 'envelope' ->> 'event_id') FILTER (accepted) AS distinct_event_ids,
    count(*) FILTER (NOT accepted) AS rejected_lines
FROM $event_lines
GROUP BY dt
