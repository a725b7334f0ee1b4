WITH all_events AS (SELECT * FROM bronze_checkouts_raw UNION ALL $read_event_files),
all_children AS (SELECT * EXCLUDE (outcome) FROM $registry_upsert),
all_awards AS (SELECT * EXCLUDE (is_new) FROM $honoree_history_merge)
SELECT * FROM (
    WITH bronze_checkouts_raw AS (SELECT * FROM all_events),
    children_dim AS (SELECT * FROM all_children),
    monthly_honorees AS (SELECT * FROM all_awards)
    SELECT * FROM $monthly_rankings
)
