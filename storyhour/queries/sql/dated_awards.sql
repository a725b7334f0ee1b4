-- The award history with its months as dates, null where unreadable.
SELECT child_id,
    CASE WHEN score_month >= '0001' AND regexp_full_match(score_month, '\d{4}-\d\d-\d\d')
        THEN try_cast(score_month AS date) END AS honoree_month
FROM monthly_honorees
