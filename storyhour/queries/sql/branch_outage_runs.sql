WITH sessions AS $fact_sessions,
calendar AS (
    SELECT branch_id,
        unnest(generate_series(min(partition_dt)::date, DATE '2024-05-31', INTERVAL 1 DAY))::date
            AS day
    FROM sessions WHERE branch_id IS NOT NULL GROUP BY branch_id
),
silent AS (
    SELECT *, day - row_number() OVER (PARTITION BY branch_id ORDER BY day)::integer AS run
    FROM calendar
    ANTI JOIN (SELECT branch_id, partition_dt::date AS day FROM sessions) USING (branch_id, day)
),
runs AS (
    SELECT branch_id, min(day) AS first_day, max(day) AS last_day, count(*)::integer AS silent_days
    FROM silent GROUP BY branch_id, run HAVING count(*) >= 3
)
SELECT *, last_day = DATE '2024-05-31' AS ongoing,
    (
        SELECT count(*) FROM sessions
        WHERE branch_id = runs.branch_id AND checked_in_at::date BETWEEN first_day AND last_day
    ) AS sessions_held
FROM runs
