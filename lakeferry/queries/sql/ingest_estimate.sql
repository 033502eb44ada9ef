WITH sizes AS (SELECT data_type, size_bytes FROM monthly_objects WHERE size_bytes > 0),
fit AS (
    SELECT if(min(size_bytes) = max(size_bytes), 0, regr_slope(duration_ms, size_bytes)) AS slope,
           avg(duration_ms) - slope * avg(size_bytes) AS intercept
    FROM transfer_events
    WHERE stage = 'ingest' AND status IN ('downloaded', 'uploaded')
      AND size_bytes IS NOT NULL AND duration_ms IS NOT NULL
),
fetches AS (
    SELECT request_id,
           coalesce((SELECT avg(size_bytes) FROM sizes s WHERE s.data_type = c.data_type),
                    (SELECT avg(size_bytes) FROM sizes), 0) AS bytes
    FROM request_catalog c JOIN outset USING (url)
    WHERE NOT known_missing AND NOT published AND (skip_reason IS NULL OR run_mode = 'full')
)
SELECT request_id, count(bytes) AS files, coalesce(sum(bytes), 0) AS expected_bytes,
       greatest(sum((SELECT intercept FROM fit) + (SELECT slope FROM fit) * bytes), 0)
           AS expected_ms
FROM ingest_requests LEFT JOIN fetches USING (request_id) GROUP BY request_id
