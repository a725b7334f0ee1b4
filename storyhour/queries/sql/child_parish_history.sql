WITH compared AS (
    SELECT *, parish IS DISTINCT FROM lag(parish) OVER visits AS opens
    FROM $winning_checkouts
    WHERE session_id IS NOT NULL AND child_id IS NOT NULL AND parish IS NOT NULL
    WINDOW visits AS (PARTITION BY child_id ORDER BY checked_in_at, session_id)
), versioned AS (
    SELECT *, (sum(opens::INT) OVER visits)::INT AS version
    FROM compared
    WINDOW visits AS (PARTITION BY child_id ORDER BY checked_in_at, session_id)
)
SELECT child_id, version, parish, min(checked_in_at) AS valid_from,
    lead(min(checked_in_at)) OVER (PARTITION BY child_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS sessions
FROM versioned
GROUP BY child_id, version, parish
