SELECT child_id, parish, date_of_birth, score_month, total_score, age_bracket
FROM $bracketed_scores
