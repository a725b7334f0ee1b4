-- Each titled book entry of a staged checkout event, with its normal title and its key.
SELECT *, upper(md5(normal_title)) AS book_key
FROM (
    SELECT * EXCLUDE (entry), entry.*, lower(trim(entry.book_title, $white_space)) AS normal_title
    FROM (SELECT * EXCLUDE (books), unnest(books) AS entry FROM $stage_checkout_events)
)
WHERE normal_title != ''
