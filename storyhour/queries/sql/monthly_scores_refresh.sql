WITH first_load AS (SELECT * FROM bronze_checkouts_raw WHERE dt < '2024-05-01'),
earlier AS (WITH bronze_checkouts_raw AS (SELECT * FROM first_load) SELECT * FROM $monthly_scores)
SELECT score.*, earlier.total_score AS previous_score
FROM $monthly_scores AS score
LEFT JOIN earlier
    ON score.child_id IS NOT DISTINCT FROM earlier.child_id
    AND score.parish IS NOT DISTINCT FROM earlier.parish
    AND score.date_of_birth IS NOT DISTINCT FROM earlier.date_of_birth
    AND score.score_month = earlier.score_month
