SELECT 'fact_sessions' AS relation, 'silver' AS layer, 'table' AS kind, count(*) AS row_count,
    count(DISTINCT partition_dt) AS partition_count
FROM $fact_sessions
UNION ALL SELECT 'fact_session_books', 'silver', 'table', count(*), count(DISTINCT partition_dt)
FROM $fact_session_books
UNION ALL SELECT 'monthly_scores', 'gold', 'table', count(*), count(DISTINCT score_month)
FROM $monthly_scores
UNION ALL SELECT 'monthly_rankings', 'gold', 'table', count(*), count(DISTINCT score_month)
FROM $monthly_rankings
UNION ALL SELECT 'dim_books', 'silver', 'table', count(*), NULL FROM $dim_books
UNION ALL SELECT 'dim_branches', 'silver', 'table', count(*), NULL FROM dim_branches
UNION ALL SELECT 'stage_checkouts', 'silver', 'view', count(*), NULL FROM $stage_checkouts
UNION ALL SELECT 'stage_checkout_events', 'silver', 'view', count(*), NULL
FROM $stage_checkout_events
UNION ALL SELECT 'monthly_metrics', 'silver', 'view', count(*), NULL FROM $monthly_metrics
UNION ALL SELECT 'branch_daily', 'silver', 'view', count(*), NULL FROM $branch_daily
UNION ALL SELECT 'bronze_health_daily', 'silver', 'view', count(*), NULL FROM $bronze_health_daily
UNION ALL SELECT 'silver_health_daily', 'silver', 'view', count(*), NULL FROM $silver_health_daily
UNION ALL SELECT 'anomaly_report', 'silver', 'view', count(*), NULL FROM $anomaly_flags
