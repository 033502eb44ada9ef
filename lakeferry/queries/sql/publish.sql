SELECT 1 AS run_no, 'publish' AS stage,
       count(*) FILTER (status = 'uploaded') AS transferred,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) AS total,
       coalesce(sum(size_bytes) FILTER (status = 'uploaded'), 0)::BIGINT AS bytes_transferred
FROM default_publish WHERE status <> 'not_selected'
