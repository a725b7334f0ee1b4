-- Each non-blank line of the event files, and whether it is one object of the declared shape.
SELECT dt, record,
    json_type(record) IS NOT DISTINCT FROM 'OBJECT'
    AND ifnull(json_type(record -> 'payload' -> 'books'), 'NULL') IN ('ARRAY', 'NULL')
    AND list_has_all(['OBJECT', 'NULL'], list_concat(
        [json_type(record -> 'envelope'), json_type(record -> 'payload')],
        json_type(record, '$.payload.books[*]')
    )) AS accepted
FROM (
    SELECT dt, try_cast(line AS json) AS record
    FROM (SELECT dt, unnest(string_split(body, chr(10))) AS line FROM event_files)
    WHERE trim(line, $white_space) != ''
)
