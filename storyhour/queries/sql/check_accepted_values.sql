SELECT event_type, count(*) AS n_records
FROM bronze_checkouts_raw
WHERE event_type NOT IN ('checkin', 'checkout')
GROUP BY ALL
