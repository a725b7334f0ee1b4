SELECT book_key, max(COLUMNS(['book_title', 'book_genre'])) FROM $titled_entries GROUP BY ALL
