SELECT unnest(from_json(record, '{
    "event_type": "text",
    "envelope": {"event_id": "text", "source_system": "text", "schema_version": "text"},
    "payload": {
        "session_id": "text", "child_id": "text", "branch_id": "text", "librarian_id": "text",
        "checked_in_at": "text", "checked_out_at": "text",
        "minutes_read": "text", "auto_checkout": "text",
        "client_id": "text", "parish": "text", "date_of_birth": "text",
        "books": [{"book_title": "text", "book_genre": "text", "notes": "text"}]
    }
}')), dt
FROM $event_lines
WHERE accepted
