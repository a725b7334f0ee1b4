WITH graded AS (
    SELECT allowed_pct, relation, row_count,
        count(*) FILTER (100 * failures > allowed_pct * row_count) AS failed_checks
    FROM (SELECT *, unnest([0, 20]) AS allowed_pct FROM $check_failures)
    GROUP BY ALL
),
gated AS (
    SELECT *, list_has_any(
        list(relation) FILTER (failed_checks > 0) OVER (PARTITION BY allowed_pct),
        CASE relation
            WHEN 'anomaly_report' THEN ['fact_sessions']
            WHEN 'monthly_scores' THEN ['dim_books', 'fact_session_books']
            WHEN 'monthly_rankings' THEN ['dim_books', 'fact_session_books', 'monthly_scores']
        END
    ) IS TRUE AS skipped
    FROM graded
)
SELECT allowed_pct, relation,
    CASE WHEN skipped THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END
        AS status,
    if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, failed_checks) AS failed_checks
FROM gated
