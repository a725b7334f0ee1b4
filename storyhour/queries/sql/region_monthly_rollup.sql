SELECT month,
    ['branch', 'parish', 'county', 'all'][1 + bit_count(grouping(county, parish, branch_id))]
        AS level,
    county, parish, branch_id,
    count(*) AS total_sessions,
    sum(minutes_read)::bigint AS total_minutes_read,
    count(DISTINCT child_id) AS unique_readers
FROM (SELECT *, partition_dt[:7] AS month FROM $fact_sessions)
LEFT JOIN $branch_regions USING (branch_id)
GROUP BY month, ROLLUP (county, parish, branch_id)
