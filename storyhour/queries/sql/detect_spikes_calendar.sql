WITH days AS (
    SELECT partition_dt, branch_id, count(*) AS sessions FROM $fact_sessions GROUP BY ALL
)
SELECT * EXCLUDE (cents), cents / 100 AS rolling_avg_28d,
    (20000 * sessions_on_day + cents) // (2 * cents) / 100 AS spike_ratio
FROM (
    SELECT today.partition_dt, branch_id, today.sessions AS sessions_on_day,
        count(*) AS days_in_window,
        ((200 * sum(earlier.sessions) + count(*)) // (2 * count(*)))::bigint AS cents
    FROM days AS today JOIN days AS earlier USING (branch_id)
    WHERE today.partition_dt::date - earlier.partition_dt::date BETWEEN 1 AND 28
    GROUP BY ALL
)
WHERE days_in_window >= 7 AND 100 * sessions_on_day >= greatest(3 * cents, 500)
