WITH raw AS $flat_events
SELECT session_id, max(child_id) AS child_id, max(branch_id) AS branch_id,
    min(started_at) AS checked_in_at, min(partition_dt) AS first_dt, count(*) AS checkins,
    (
        SELECT count(*) FROM raw WHERE event_type = 'checkout' AND session_id = arrival.session_id
    ) AS invalid_checkouts
FROM raw AS arrival ANTI JOIN $stage_checkouts USING (session_id)
WHERE event_type = 'checkin' AND session_id IS NOT NULL
GROUP BY session_id
