-- The leaderboard of "judged", a relation of competing score rows that the caller names.
SELECT child_id, parish, date_of_birth, age_bracket,
    visit_days, total_sessions, total_books, genre_count, COLUMNS('_score'),
    row_number() OVER contest AS parish_rank, repeat_eligible, score_month
FROM judged
WINDOW contest AS (
    PARTITION BY parish, age_bracket, score_month
    ORDER BY total_score DESC, child_id NULLS LAST, date_of_birth NULLS LAST
)
