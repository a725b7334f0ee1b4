WITH weighted AS (
    SELECT *,
        unnest(['current', 'equal', 'volume']) AS scheme,
        unnest([[40, 30, 20, 10], [25, 25, 25, 25], [20, 50, 20, 10]]) AS weights
    FROM $monthly_metrics
),
leaders AS (
    SELECT scheme, score.parish, age_bracket, score.score_month, score.child_id, score.total_score
    FROM $scored AS score
    JOIN (SELECT DISTINCT date_of_birth, score_month, age_bracket FROM $age_brackets) AS bracket
        ON score.date_of_birth IS NOT DISTINCT FROM bracket.date_of_birth
        AND score.score_month = bracket.score_month
    WHERE age_bracket IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scheme, score.parish, age_bracket, score.score_month
        ORDER BY score.total_score DESC, score.child_id NULLS LAST
    )
)
SELECT *,
    child_id IS DISTINCT FROM max(child_id) FILTER (scheme = 'current')
        OVER (PARTITION BY parish, age_bracket, score_month) AS leader_changed
FROM leaders
