WITH active AS (
    SELECT DISTINCT child_id, date_trunc('month', checked_in_at)::date AS month
    FROM $fact_sessions
    WHERE child_id IS NOT NULL
),
joined AS (
    SELECT child_id, min(month) AS cohort_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM active GROUP BY child_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::integer AS months_since, cohort_size,
    count(*) AS active_readers, count(*) / cohort_size AS retention
FROM active JOIN joined USING (child_id)
GROUP BY cohort_month, month, cohort_size
