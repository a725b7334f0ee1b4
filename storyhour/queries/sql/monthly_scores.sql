WITH weighted AS (SELECT *, [40, 30, 20, 10] AS weights FROM $monthly_metrics)
SELECT * EXCLUDE (weights, sessions_with_books, score_month), score_month FROM $scored
