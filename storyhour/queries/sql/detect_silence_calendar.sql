WITH sessions AS $fact_sessions,
expected AS (
    SELECT DISTINCT '2024-05-' || unnest(range(24, 32)) AS partition_dt, branch_id
    FROM sessions
    WHERE branch_id IS NOT NULL AND sessions.partition_dt BETWEEN '2024-05-03' AND '2024-05-31'
)
SELECT *, partition_dt NOT IN (SELECT partition_dt FROM sessions) AS total_outage
FROM expected ANTI JOIN sessions USING (partition_dt, branch_id)
