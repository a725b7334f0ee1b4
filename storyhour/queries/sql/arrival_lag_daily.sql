SELECT partition_dt,
    count(*) AS checkouts,
    count(*) FILTER (days_late < 0) AS future_dated,
    count(*) FILTER (days_late = 0) AS same_day,
    count(*) FILTER (days_late > 0 AND days_late <= 7) AS late_within_week,
    count(*) FILTER (days_late > 7) AS late_over_week,
    max(days_late)::integer AS max_lag_days,
    count(*) FILTER (strftime(checked_in_at, '%Y-%m') < partition_dt[:7]) AS after_month_end
FROM (SELECT *, partition_dt::date - checked_out_at::date AS days_late FROM $stage_checkouts)
GROUP BY partition_dt
