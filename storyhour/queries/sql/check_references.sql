WITH sessions AS $fact_sessions
SELECT relation, column_name, missing_value, count(*) AS n_records
FROM (
    SELECT 'fact_sessions', 'child_id', child_id
    FROM sessions ANTI JOIN children_dim USING (child_id)
    UNION ALL
    SELECT 'fact_sessions', 'branch_id', branch_id
    FROM sessions ANTI JOIN dim_branches USING (branch_id)
    UNION ALL
    SELECT 'fact_session_books', 'session_id', session_id
    FROM $fact_session_books ANTI JOIN sessions USING (session_id)
    UNION ALL
    SELECT 'monthly_honorees', 'child_id', child_id
    FROM monthly_honorees ANTI JOIN children_dim USING (child_id)
) AS dangling(relation, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
