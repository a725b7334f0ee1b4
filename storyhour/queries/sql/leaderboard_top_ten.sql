SELECT parish, age_bracket, score_month, parish_rank, child_id, total_score, repeat_eligible
FROM $monthly_rankings
WHERE parish_rank <= 10
