WITH dated AS (
    SELECT logged_at::DATE AS log_date, coalesce(data_type, '') AS data_type, error_type, url,
           min(logged_at::DATE) OVER (PARTITION BY error_type, url) AS first_date
    FROM log_records
),
days AS (
    SELECT log_date, data_type, error_type, count(*) AS records, count(DISTINCT url) AS urls,
           count(DISTINCT url) FILTER (log_date = first_date) AS first_time_urls
    FROM dated GROUP BY ALL
)
SELECT *, (SELECT sum(records)::BIGINT FROM days e
           WHERE e.data_type = d.data_type AND e.error_type = d.error_type
             AND e.log_date BETWEEN d.log_date - 6 AND d.log_date) AS records_7d
FROM days d
