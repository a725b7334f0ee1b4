SELECT parish, age_bracket, score_month, child_id, total_score, parish_rank
FROM $monthly_rankings
WHERE repeat_eligible AND child_id IS NOT NULL AND parish IS NOT NULL
QUALIFY parish_rank = min(parish_rank) OVER (PARTITION BY parish, age_bracket, score_month)
