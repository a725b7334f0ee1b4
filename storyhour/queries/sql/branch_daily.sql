SELECT * EXCLUDE (timed, unique_readers, auto_checkout_sessions),
    (20 * total_minutes_read + sign(total_minutes_read) * timed) // (2 * timed) / 10
        AS avg_minutes_per_session,
    unique_readers, auto_checkout_sessions
FROM (
    SELECT partition_dt, branch_name, parish, county,
        count(*) AS total_sessions,
        sum(minutes_read)::bigint AS total_minutes_read,
        count(minutes_read) AS timed,
        count(DISTINCT child_id) AS unique_readers,
        count(*) FILTER (is_auto_checkout) AS auto_checkout_sessions
    FROM $fact_sessions
    LEFT JOIN dim_branches USING (branch_id)
    GROUP BY ALL
)
ORDER BY partition_dt DESC, total_sessions DESC
