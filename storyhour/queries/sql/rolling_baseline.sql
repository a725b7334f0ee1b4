SELECT * EXCLUDE (history),
    ((200 * list_sum(history) + len(history)) // (2 * len(history)))::bigint / 100
        AS rolling_avg_28d,
    ifnull(len(history), 0) AS days_in_window
FROM (
    SELECT partition_dt, branch_id, branch_name, parish,
        count(*) AS sessions_on_day,
        count(DISTINCT child_id) AS unique_children,
        list(count(*)) OVER (
            PARTITION BY branch_id
            ORDER BY partition_dt, branch_name NULLS LAST, parish NULLS LAST
            ROWS 28 PRECEDING EXCLUDE CURRENT ROW
        ) AS history
    FROM $fact_sessions
    LEFT JOIN dim_branches USING (branch_id)
    GROUP BY partition_dt, branch_id, branch_name, parish
)
