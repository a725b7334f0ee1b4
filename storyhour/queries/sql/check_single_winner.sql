SELECT if(grouping(age_bracket) = 0, 'parish_bracket_month', 'parish_month') AS grouped_by,
    parish, age_bracket, score_month, count(*) FILTER (parish_rank = 1) AS rank1_count
FROM $monthly_rankings
GROUP BY parish, score_month, ROLLUP (age_bracket)
HAVING rank1_count > 1
