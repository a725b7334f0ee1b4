SELECT *, epoch(as_of - max_loaded_at::timestamp) / 3600 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
         WHEN age_hours > 24 THEN 'warn'
         ELSE 'pass' END AS status
FROM (
    SELECT TIMESTAMP '2024-05-31' + to_hours(unnest([12, 24, 36, 60])) AS as_of,
        max(dt)::date AS max_loaded_at
    FROM bronze_checkouts_raw
)
