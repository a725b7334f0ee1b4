-- Every score row with the bracket of the child's age on the first of the month.
SELECT * EXCLUDE (age),
    CASE WHEN age IS NULL THEN 'Unknown'
         WHEN age >= 12 THEN 'Secondary'
         WHEN age >= 6 THEN 'Primary' END AS age_bracket
FROM (
    SELECT *,
        CASE WHEN date_of_birth >= '0001' AND regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d')
            THEN date_sub('year', try_cast(date_of_birth AS date), score_month::date) END AS age
    FROM $monthly_scores
)
