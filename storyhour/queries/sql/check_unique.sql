SELECT column_name, repeated_value, count(*) AS n_records
FROM $stage_checkouts UNPIVOT (repeated_value FOR column_name IN (session_id, event_id))
GROUP BY ALL
HAVING n_records > 1
