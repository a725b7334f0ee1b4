-- Each competing score row once per award of its child, with the published eligibility.
SELECT *,
    bool_or(
        honoree_month >= score_month - INTERVAL 3 MONTH
        AND honoree_month <= score_month - INTERVAL 1 MONTH
    ) OVER (PARTITION BY child_id) IS NOT TRUE AS repeat_eligible
FROM $bracketed_scores
LEFT JOIN $dated_awards USING (child_id)
WHERE age_bracket IS NOT NULL
