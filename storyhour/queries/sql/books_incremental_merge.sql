WITH first_load AS (SELECT * FROM bronze_checkouts_raw WHERE dt < '2024-05-01'),
earlier AS (WITH bronze_checkouts_raw AS (SELECT * FROM first_load) SELECT * FROM $dim_books)
SELECT book.*,
    CASE WHEN earlier.book_key IS NULL THEN 'inserted'
         WHEN book IS DISTINCT FROM earlier THEN 'updated'
         ELSE 'kept' END AS outcome
FROM $dim_books AS book LEFT JOIN earlier ON book.book_key = earlier.book_key
