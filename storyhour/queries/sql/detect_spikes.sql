SELECT partition_dt, branch_id, branch_name, parish, 'SPIKE' AS flag_type,
    sessions_on_day, rolling_avg_28d,
    (20000 * sessions_on_day + cents) // (2 * cents) / 100 AS spike_ratio,
    printf('%d sessions vs 28-day avg of %s (%.1fx baseline)', sessions_on_day,
        rolling_avg_28d::varchar, (2000 * sessions_on_day + cents) // (2 * cents) / 10) AS notes
FROM (SELECT *, round(100 * rolling_avg_28d)::bigint AS cents FROM $rolling_baseline)
WHERE days_in_window >= 7 AND 100 * sessions_on_day >= greatest(3 * cents, 500)
