SELECT event_id, session_id, partition_dt, entry_number::integer AS entry_number, entry.book_title
FROM (
    SELECT *, unnest(books) AS entry, generate_subscripts(books, 1) AS entry_number
    FROM $flat_events
)
WHERE trim(entry.book_title, $white_space) = ''
