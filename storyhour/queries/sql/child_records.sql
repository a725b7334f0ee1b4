-- The registration files that hold one JSON object, with its fields.
SELECT file_path, written_at, record ->> 'child_id' AS child_id,
    record ->> 'parish' AS parish, record ->> 'date_of_birth' AS date_of_birth
FROM (SELECT *, try_cast(body AS json) AS record FROM child_files)
WHERE json_type(record) = 'OBJECT'
