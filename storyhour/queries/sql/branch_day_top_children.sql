SELECT partition_dt, branch_id, top_child_id, top_child_sessions, sessions_on_day,
    count(*) OVER (PARTITION BY partition_dt, branch_id) AS tied_children,
    (2000 * top_child_sessions + sessions_on_day) // (2 * sessions_on_day) / 10 AS top_child_pct,
    sessions_on_day >= 4 AND 10 * top_child_sessions >= 3 * sessions_on_day AS flagged
FROM (
    SELECT partition_dt, branch_id, child_id AS top_child_id, count(*) AS top_child_sessions,
        (sum(count(*)) OVER (PARTITION BY partition_dt, branch_id))::BIGINT AS sessions_on_day
    FROM $fact_sessions
    WHERE branch_id IS NOT NULL
    GROUP BY partition_dt, branch_id, child_id
    QUALIFY rank() OVER (PARTITION BY partition_dt, branch_id ORDER BY count(*) DESC) = 1
)
