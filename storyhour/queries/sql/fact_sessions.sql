SELECT * EXCLUDE (event_id, parish, date_of_birth) FROM $winning_checkouts
