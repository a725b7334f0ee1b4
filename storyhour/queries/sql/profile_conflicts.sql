SELECT child_id,
    list_sort(list_distinct(list(parish))) AS parishes,
    list_sort(list_distinct(list(date_of_birth))) AS birth_dates,
    count(partition_dt) AS checkouts,
    count(*) - count(partition_dt) AS registry_rows
FROM ($stage_checkouts UNION ALL BY NAME SELECT * FROM children_dim)
WHERE child_id IS NOT NULL
GROUP BY child_id
HAVING greatest(count(DISTINCT parish), count(DISTINCT date_of_birth)) > 1
