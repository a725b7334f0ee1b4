SELECT child_id, parish, date_of_birth, score_month, age_bracket, honoree_month, repeat_eligible
FROM $scores_with_awards
