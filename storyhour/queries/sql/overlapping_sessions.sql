WITH sessions AS $fact_sessions
SELECT child_id, a.session_id AS session_a, b.session_id AS session_b,
    (epoch_us(least(a.checked_out_at, b.checked_out_at))
        - epoch_us(greatest(a.checked_in_at, b.checked_in_at))) / 1000000 AS overlap_seconds,
    a.branch_id = b.branch_id AS same_branch
FROM sessions AS a JOIN sessions AS b USING (child_id)
WHERE a.session_id < b.session_id AND overlap_seconds > 0
