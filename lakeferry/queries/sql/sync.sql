SELECT 1 AS run_no, stage,
       count(*) FILTER (status IN ('downloaded', 'uploaded')) AS transferred,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed,
       count(status) AS total,
       coalesce(sum(size_bytes) FILTER (status IN ('downloaded', 'uploaded')), 0)::BIGINT
           AS bytes_transferred
FROM (VALUES ('ingest'), ('publish')) stages (stage)
LEFT JOIN (SELECT 'ingest' AS stage, status, fetched_bytes AS size_bytes FROM first_run
           UNION ALL
           SELECT 'publish', status, size_bytes FROM synced_publish) USING (stage)
GROUP BY stage
