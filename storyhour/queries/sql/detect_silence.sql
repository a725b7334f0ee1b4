WITH days AS $rolling_baseline,
expected AS (
    SELECT DISTINCT
        unnest((SELECT list(DISTINCT partition_dt) FROM days WHERE partition_dt >= '2024-05-24'))
            AS partition_dt,
        branch_id, branch_name, parish
    FROM days
    WHERE days.partition_dt >= '2024-05-03'
)
SELECT *, 'SILENCE' AS flag_type, 0::bigint AS sessions_on_day,
    printf('No sessions recorded at %s on %s despite activity in the past 28 days',
        branch_name, partition_dt) AS notes
FROM expected ANTI JOIN days USING (partition_dt, branch_id)
