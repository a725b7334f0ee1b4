SELECT *, false AS is_new FROM monthly_honorees
UNION ALL
SELECT *, true
FROM (
    SELECT child_id, honoree_month::varchar
    FROM $read_honoree_files
    WHERE child_id IS NOT NULL AND honoree_month IS NOT NULL
    EXCEPT
    SELECT child_id, score_month FROM monthly_honorees
)
