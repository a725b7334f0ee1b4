WITH visits AS (
    SELECT child_id, date_trunc('month', checked_in_at)::timestamp AS score_month, is_auto_checkout,
        EXISTS (
            SELECT * FROM $detect_spikes AS flag
            WHERE flag.partition_dt = visit.partition_dt AND flag.branch_id = visit.branch_id
        ) AS in_spike,
        EXISTS (
            SELECT * FROM $detect_concentration AS flag
            WHERE flag.partition_dt = visit.partition_dt AND flag.branch_id = visit.branch_id
                AND flag.top_child_id = visit.child_id
        ) AS dominates
    FROM $fact_sessions AS visit
)
SELECT parish, age_bracket, score_month, child_id, total_score,
    count(in_spike) AS sessions,
    count(*) FILTER (is_auto_checkout) AS auto_sessions,
    count(*) FILTER (in_spike) AS spike_sessions,
    count(*) FILTER (dominates) AS concentration_sessions,
    bool_or(in_spike OR dominates) IS TRUE AS needs_review
FROM $honoree_selection
LEFT JOIN visits USING (child_id, score_month)
GROUP BY ALL
