SELECT partition_dt, branch_id, branch_name, parish, 'CHILD_CONCENTRATION' AS flag_type,
    sessions_on_day, top_child_id, top_child_sessions,
    (2000 * top_child_sessions + sessions_on_day) // (2 * sessions_on_day) / 10 AS top_child_pct,
    printf('Child %s accounts for %d of %d sessions (%.1f%%)',
        top_child_id, top_child_sessions, sessions_on_day, top_child_pct) AS notes
FROM (
    SELECT partition_dt, branch_id, child_id AS top_child_id, count(*) AS top_child_sessions
    FROM $fact_sessions
    GROUP BY partition_dt, branch_id, child_id
    QUALIFY rank() OVER (PARTITION BY partition_dt, branch_id ORDER BY count(*) DESC) = 1
)
JOIN $rolling_baseline USING (partition_dt, branch_id)
WHERE sessions_on_day BETWEEN 4 AND 2 * top_child_sessions
