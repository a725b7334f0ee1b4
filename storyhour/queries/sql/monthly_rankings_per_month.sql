WITH judged AS (
    SELECT *, NOT EXISTS (
        SELECT * FROM $dated_awards AS award
        WHERE award.child_id = score.child_id
            AND honoree_month >= score.score_month - INTERVAL 3 MONTH
            AND honoree_month <= score.score_month - INTERVAL 1 MONTH
    ) AS repeat_eligible
    FROM $bracketed_scores AS score
    WHERE age_bracket IS NOT NULL
)
SELECT * FROM $ranked
