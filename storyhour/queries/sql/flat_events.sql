-- Every raw event with its fields as columns, and its times, minutes and timer flag as read.
SELECT * EXCLUDE (times), times[1] AS started_at, times[2] AS ended_at
FROM (
    SELECT *,
        [
            CASE WHEN text >= '0001' AND regexp_full_match(text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_extract(text, '^.{19}(\.\d+)?') AS timestamp) END
            FOR text IN [checked_in_at, checked_out_at]
        ] AS times,
        CASE WHEN regexp_full_match(minutes_read, '[+-]?\d+')
            THEN try_cast(minutes_read AS integer) END AS minutes,
        CASE WHEN lower(auto_checkout) IN ('true', 't', '1') THEN true
             WHEN lower(auto_checkout) IN ('false', 'f', '0') THEN false END AS by_timer
    FROM (
        SELECT event_type, envelope.*, payload.*, dt AS partition_dt FROM bronze_checkouts_raw
    )
)
