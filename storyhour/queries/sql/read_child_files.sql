SELECT child_id, parish, date_of_birth FROM $child_records
