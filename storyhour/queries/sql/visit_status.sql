SELECT session_id,
    CASE WHEN checkins > 0 AND checkouts > 0 THEN 'closed'
         WHEN checkins > 0 THEN 'open'
         ELSE 'checkout_only' END AS status,
    checked_in_at, checked_out_at,
    ifnull(checkins, 0) AS checkins, ifnull(checkouts, 0) AS checkouts
FROM (
    SELECT session_id, min(started_at) AS checked_in_at, count(*) AS checkins
    FROM $flat_events WHERE event_type = 'checkin' GROUP BY ALL
)
FULL JOIN (
    SELECT session_id, max(checked_out_at) AS checked_out_at, count(*) AS checkouts
    FROM $stage_checkouts GROUP BY ALL
) USING (session_id)
WHERE session_id IS NOT NULL
