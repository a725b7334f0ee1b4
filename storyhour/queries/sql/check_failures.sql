-- Each of the 34 checks with its failures and the number of rows in its relation.
WITH sessions AS $fact_sessions,
books AS $dim_books,
rankings AS $monthly_rankings,
counted(relation, row_count, checks) AS (
    SELECT 'fact_sessions', count(*), [
        ('not_null', 'session_id', count(*) - count(session_id)),
        ('not_null', 'child_id', count(*) - count(child_id)),
        ('not_null', 'minutes_read', count(*) - count(minutes_read)),
        ('not_null', 'checked_in_at', count(*) - count(checked_in_at)),
        ('not_null', 'checked_out_at', count(*) - count(checked_out_at)),
        ('unique', 'session_id', (SELECT count(*) FROM (
            SELECT 1 FROM sessions GROUP BY session_id HAVING count(session_id) > 1))),
        ('non_negative', 'minutes_read', count(*) FILTER (minutes_read < 0)),
        ('ordered', 'checked_out_at', count(*) FILTER (checked_in_at > checked_out_at))
    ] FROM sessions
    UNION ALL
    SELECT 'dim_books', count(*), [
        ('not_null', 'book_key', count(*) - count(book_key)),
        ('not_null', 'book_title', count(*) - count(book_title)),
        ('not_null', 'book_genre', count(*) - count(book_genre)),
        ('unique', 'book_key', (SELECT count(*) FROM (
            SELECT 1 FROM books GROUP BY book_key HAVING count(book_key) > 1))),
        ('not_blank', 'book_title', count(*) FILTER (trim(book_title, $white_space) = ''))
    ] FROM books
    UNION ALL
    SELECT 'fact_session_books', count(*), [
        ('not_null', 'session_id', count(*) - count(session_id)),
        ('not_null', 'book_key', count(*) - count(book_key)),
        ('unique_combination', 'book_key', (SELECT count(*) FROM $check_unique_combination))
    ] FROM $fact_session_books
    UNION ALL
    SELECT 'anomaly_report', count(*), [
        ('not_null', 'partition_dt', count(*) - count(partition_dt)),
        ('not_null', 'branch_id', count(*) - count(branch_id)),
        ('not_null', 'flag_type', count(*) - count(flag_type)),
        ('not_null', 'notes', count(*) - count(notes)),
        ('accepted_values', 'flag_type', count(DISTINCT flag_type)
            FILTER (flag_type NOT IN ('SPIKE', 'SILENCE', 'CHILD_CONCENTRATION')))
    ] FROM $anomaly_flags
    UNION ALL
    SELECT 'monthly_scores', count(*), [
        ('not_null', 'child_id', count(*) - count(child_id)),
        ('not_null', 'parish', count(*) - count(parish)),
        ('not_null', 'total_score', count(*) - count(total_score)),
        ('not_null', 'score_month', count(*) - count(score_month)),
        ('between', 'total_score', count(*) FILTER (total_score NOT BETWEEN 0 AND 100))
    ] FROM $monthly_scores
    UNION ALL
    SELECT 'monthly_rankings', count(*), [
        ('not_null', 'child_id', count(*) - count(child_id)),
        ('not_null', 'parish', count(*) - count(parish)),
        ('not_null', 'age_bracket', count(*) - count(age_bracket)),
        ('not_null', 'parish_rank', count(*) - count(parish_rank)),
        ('not_null', 'repeat_eligible', count(*) - count(repeat_eligible)),
        ('not_null', 'total_score', count(*) - count(total_score)),
        ('accepted_values', 'age_bracket', count(DISTINCT age_bracket)
            FILTER (age_bracket NOT IN ('Primary', 'Secondary', 'Unknown'))),
        ('single_winner', 'parish_rank', (SELECT count(*) FROM (
            SELECT 1 FROM rankings GROUP BY parish, age_bracket, score_month
            HAVING count(*) FILTER (parish_rank = 1) > 1)))
    ] FROM rankings
)
SELECT relation, row_count,
    unnest(checks::struct(check_name varchar, column_name varchar, failures bigint)[],
        recursive := true)
FROM counted
