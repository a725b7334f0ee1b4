SELECT relation, partition_value, count(*) AS row_count
FROM (
    SELECT 'bronze_checkouts_raw' AS relation, dt AS partition_value FROM bronze_checkouts_raw
    UNION ALL SELECT 'children_dim', NULL FROM children_dim
    UNION ALL SELECT 'monthly_honorees', NULL FROM monthly_honorees
    UNION ALL SELECT 'fact_sessions', partition_dt FROM $fact_sessions
    UNION ALL SELECT 'dim_books', NULL FROM $dim_books
    UNION ALL SELECT 'fact_session_books', partition_dt FROM $fact_session_books
    UNION ALL SELECT 'monthly_scores', score_month::DATE::TEXT FROM $monthly_scores
    UNION ALL SELECT 'monthly_rankings', score_month::DATE::TEXT FROM $monthly_rankings
)
GROUP BY ALL
