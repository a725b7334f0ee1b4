"""Schemas of the inputs and of the published tables.

Schemas are never inferred. Inference needs an extra pass over the input, varies with the data, and
would cast daily partition values to dates and monthly ones to timezone-aware timestamps.
"""

# Inputs. Devices format numbers and booleans inconsistently, so every value is read as a string.

EVENT_HEADER = """
    event_type string,
    envelope struct<event_id: string, source_system: string, schema_version: string>"""
PAYLOAD_FIELDS = """
    session_id string, child_id string, branch_id string, librarian_id string,
    checked_in_at string, checked_out_at string, minutes_read string, auto_checkout string,
    client_id string, parish string, date_of_birth string"""
BOOK_LIST = "array<struct<book_title: string, book_genre: string, notes: string>>"
EVENT_BODY = f"{EVENT_HEADER}, payload struct<{PAYLOAD_FIELDS}, books {BOOK_LIST}>"
EVENTS = f"{EVENT_BODY}, dt string"
CHILDREN = "child_id string, parish string, date_of_birth string"
HONOREES = "child_id string, score_month string"
BRANCHES = "branch_id string, branch_name string, parish string, county string"

# Files pending ingestion, one row per file.

EVENT_FILES = "file_path string, dt string, body string"
RECORD_FILES = "file_path string, written_at timestamp_ntz, body string"

# The silver layer.

FACT_SESSIONS = """
    session_id string, child_id string, branch_id string, librarian_id string,
    checked_in_at timestamp_ntz, checked_out_at timestamp_ntz,
    minutes_read int, is_auto_checkout boolean,
    client_id string, source_system string, schema_version string, partition_dt string"""
# All fields of the checkout retained for each session, for comparison with incoming versions.
SESSION_VERSIONS = """
    event_id string, session_id string, child_id string, branch_id string, librarian_id string,
    checked_in_at timestamp_ntz, checked_out_at timestamp_ntz,
    minutes_read int, is_auto_checkout boolean,
    client_id string, parish string, date_of_birth string,
    source_system string, schema_version string, partition_dt string"""
DIM_BOOKS = "book_key string, book_title string, book_genre string"
FACT_SESSION_BOOKS = """
    session_id string, child_id string, branch_id string, book_key string, notes string,
    checked_out_at string, is_auto_checkout boolean, partition_dt string"""

# The gold layer.

MONTHLY_SCORES = """
    child_id string, parish string, date_of_birth string,
    visit_days bigint, total_sessions bigint, total_books bigint, genre_count bigint,
    completeness_ratio double,
    consistency_score double, volume_score double, diversity_score double,
    completeness_score double, total_score double, score_month timestamp_ntz"""
MONTHLY_RANKINGS = """
    child_id string, parish string, date_of_birth string, age_bracket string,
    visit_days bigint, total_sessions bigint, total_books bigint, genre_count bigint,
    consistency_score double, volume_score double, diversity_score double,
    completeness_score double, total_score double,
    parish_rank bigint, repeat_eligible boolean, score_month timestamp_ntz"""

PARISH_PERIODS = """
    child_id string, version int, parish string, valid_from timestamp_ntz, valid_to timestamp_ntz,
    is_current boolean, sessions bigint"""

# Tables written only by the streaming jobs.

BRONZE_HEALTH_DAILY = """
    partition_dt string, raw_events bigint, raw_checkout_events bigint, raw_checkin_events bigint,
    missing_event_id bigint, missing_session_id bigint, missing_branch_id bigint,
    missing_checked_in_at bigint, missing_checked_out_at bigint, missing_minutes_read bigint"""
VISITS = """
    session_id string, status string, checked_in_at timestamp_ntz, checked_out_at timestamp_ntz,
    checkins bigint, checkouts bigint, first_dt string"""
BRANCH_DAILY = """
    partition_dt string, branch_name string, parish string, county string,
    total_sessions bigint, total_minutes_read bigint, avg_minutes_per_session double,
    unique_readers bigint, auto_checkout_sessions bigint"""
BRANCH_DAYS = """
    partition_dt string, branch_id string, sessions bigint, unique_children bigint,
    top_child_sessions bigint"""
CHILD_DAYS = "partition_dt string, branch_id string, child_id string, visits bigint"
ANOMALY_FLAGS = """
    partition_dt string, branch_id string, branch_name string, parish string, flag_type string,
    sessions_on_day bigint, rolling_avg_28d double, spike_ratio double,
    top_child_id string, top_child_sessions bigint, top_child_pct double, notes string"""
