SELECT *
FROM (
    SELECT unnest([0, 10]) AS lower_bound, unnest([100, 90]) AS upper_bound,
        child_id, parish, date_of_birth, score_month, total_score
    FROM $monthly_scores
)
WHERE total_score NOT BETWEEN lower_bound AND upper_bound
