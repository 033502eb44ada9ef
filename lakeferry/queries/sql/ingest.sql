SELECT 1 AS run_no, 'ingest' AS stage,
       count(*) FILTER (status = 'downloaded') AS transferred,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) AS total,
       coalesce(sum(fetched_bytes) FILTER (status = 'downloaded'), 0)::BIGINT AS bytes_transferred
FROM first_run
