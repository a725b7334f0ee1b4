-- One county and one parish for each listed branch.
SELECT branch_id, max(county) AS county, max(parish) AS parish FROM dim_branches GROUP BY ALL
