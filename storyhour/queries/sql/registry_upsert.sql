WITH newest AS (
    SELECT DISTINCT ON (child_id) child_id, parish, date_of_birth
    FROM $child_records
    WHERE child_id IS NOT NULL
    ORDER BY written_at DESC, file_path DESC
)
SELECT *, 'kept' AS outcome FROM children_dim ANTI JOIN newest USING (child_id)
UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN children_dim USING (child_id)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN children_dim USING (child_id)
