SELECT *, '2024-05-31 23:00:00' AS flagged_at
FROM $anomaly_flags
ORDER BY partition_dt DESC, flag_type, branch_name NULLS LAST
