SELECT * EXCLUDE (row_count), failures = 0 AS passed FROM $check_failures
