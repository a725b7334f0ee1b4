WITH monthly_honorees AS (
    SELECT record ->> 'child_id' AS child_id, record ->> 'score_month' AS score_month
    FROM (SELECT try_cast(body AS json) AS record FROM honoree_files)
    WHERE json_type(record) = 'OBJECT'
)
SELECT * FROM $dated_awards
