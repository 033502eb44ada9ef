SELECT event_at::DATE AS event_date, stage, coalesce(data_type, '') AS data_type,
       count(*) FILTER (status IN ('downloaded', 'uploaded')) AS transferred,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed,
       coalesce(sum(size_bytes) FILTER (status IN ('downloaded', 'uploaded')), 0)::BIGINT
           AS bytes_transferred
FROM transfer_events GROUP BY ALL
