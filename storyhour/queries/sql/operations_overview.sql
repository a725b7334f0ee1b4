SELECT partition_dt, raw_events,
    ifnull(silver_sessions, 0) AS silver_sessions,
    ifnull(events_dropped_in_silver, 0) AS events_dropped_in_silver,
    ifnull(reported_sessions, 0) AS reported_sessions,
    ifnull(spike_flags, 0) AS spike_flags,
    ifnull(silence_flags, 0) AS silence_flags,
    ifnull(concentration_flags, 0) AS concentration_flags
FROM $bronze_health_daily
LEFT JOIN $silver_health_daily USING (partition_dt)
LEFT JOIN (
    SELECT partition_dt, sum(total_sessions)::bigint AS reported_sessions
    FROM $branch_daily GROUP BY ALL
) USING (partition_dt)
LEFT JOIN (
    SELECT partition_dt,
        count(spike_ratio) AS spike_flags,
        count(*) FILTER (sessions_on_day = 0) AS silence_flags,
        count(top_child_pct) AS concentration_flags
    FROM $anomaly_flags GROUP BY ALL
) USING (partition_dt)
