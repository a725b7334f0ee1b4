SELECT * FROM $fact_sessions WHERE minutes_read < 0
