WITH erased AS (
    SELECT payload.child_id FROM main.bronze_checkouts_raw GROUP BY 1 HAVING max(dt) < '2024-03-01'
), remaining AS (
    WITH bronze_checkouts_raw AS (
        FROM main.bronze_checkouts_raw
        WHERE CASE WHEN payload.child_id IS NOT NULL THEN payload.child_id IN (FROM erased)
            ELSE payload.session_id IN (
                SELECT payload.session_id FROM main.bronze_checkouts_raw
                WHERE payload.child_id IN (FROM erased)
            )
        END IS NOT TRUE
    ),
    children_dim AS (FROM main.children_dim ANTI JOIN erased USING (child_id)),
    monthly_honorees AS (FROM main.monthly_honorees ANTI JOIN erased USING (child_id))
    FROM $stored_row_counts
)
SELECT relation, partition_value, max(earlier) AS rows_before, max(later) AS rows_after
FROM (
    SELECT relation, partition_value, row_count AS earlier, 0 AS later FROM $stored_row_counts
    UNION ALL SELECT relation, partition_value, 0, row_count FROM remaining
)
GROUP BY ALL
