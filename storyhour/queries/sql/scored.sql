-- Scores for the rows of "weighted", a relation of metrics and four weights that the caller names.
-- Each component is worked out in hundredths of a point, rounded half up.
SELECT * EXCLUDE (parts),
    parts[1] / 100 AS consistency_score, parts[2] / 100 AS volume_score,
    parts[3] / 100 AS diversity_score, parts[4] / 100 AS completeness_score,
    list_sum(parts)::bigint / 100 AS total_score
FROM (
    SELECT *, [
        (200 * part[1] * least(part[2], part[3]) + part[3]) // (2 * part[3])
        FOR part IN [
            [weights[1], visit_days, 16],
            [weights[2], total_books, 20],
            [weights[3], genre_count, 5],
            [weights[4], sessions_with_books, greatest(total_sessions, 1)]
        ]
    ] AS parts
    FROM weighted
)
