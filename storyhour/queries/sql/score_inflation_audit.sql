SELECT *, (published_score::decimal(9, 2) - deduped_score::decimal(9, 2))::double
    AS score_difference
FROM (
    SELECT child_id, score_month, count(*) AS published_rows,
        sum(total_books)::bigint AS published_books, max(total_score) AS published_score
    FROM $monthly_scores WHERE child_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT child_id, score_month, total_books AS deduped_books, total_score AS deduped_score
    FROM $monthly_scores_deduped
) USING (child_id, score_month)
WHERE published_rows > 1 OR deduped_score IS NULL
    OR published_books != deduped_books OR published_score != deduped_score
