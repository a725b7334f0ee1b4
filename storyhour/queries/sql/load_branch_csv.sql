SELECT nullif(COLUMNS('.+'), '') AS "\0" FROM dim_branches
