SELECT time_bucket(INTERVAL 15 MINUTES, logged_at) - to_minutes(back) AS window_start, error_type,
       count(*) AS records, max(logged_at) AS last_error_at
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM log_records)
GROUP BY ALL
