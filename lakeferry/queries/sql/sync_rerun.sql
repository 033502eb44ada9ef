WITH remaining AS (
    SELECT rel_path, size_bytes, checksum FROM synced_publish WHERE status <> 'uploaded'
),
second_ingest AS (
    SELECT r.rel_path, a.size_bytes, a.checksum,
           CASE WHEN r.reason IN ('known_missing', 'missing_file') THEN 'skipped'
                WHEN coalesce(fetched, recorded) IS NOT NULL AND f.checksum IS NOT NULL
                    THEN 'skipped'
                WHEN published OR p.status = 'uploaded' THEN 'skipped'
                WHEN a.error_type IS NOT NULL THEN 'failed'
                WHEN a.checksum = f.checksum THEN 'skipped'
                ELSE 'downloaded' END AS status
    FROM first_run r
    JOIN answers a ON a.url = r.url AND 2 BETWEEN from_run AND to_run
    LEFT JOIN remaining f ON f.rel_path = r.rel_path
    LEFT JOIN synced_publish p ON p.rel_path = r.rel_path
),
landed_again AS (SELECT * EXCLUDE (status) FROM second_ingest WHERE status = 'downloaded'),
second_publish AS (
    SELECT f.size_bytes,
           CASE WHEN u.checksum = f.checksum THEN 'skipped'
                WHEN 'data/' || rel_path IN (FROM refused_puts) THEN 'failed'
                ELSE 'uploaded' END AS status
    FROM (FROM landed_again UNION ALL FROM remaining ANTI JOIN landed_again USING (rel_path)) f
    LEFT JOIN uploads u USING (rel_path)
),
items AS (
    SELECT 1 AS run_no, 'ingest' AS stage, status, fetched_bytes AS size_bytes FROM first_run
    UNION ALL SELECT 1, 'publish', status, size_bytes FROM synced_publish
    UNION ALL SELECT 2, 'ingest', status, size_bytes FROM second_ingest
    UNION ALL SELECT 2, 'publish', status, size_bytes FROM second_publish
)
SELECT run_no, stage,
       count(*) FILTER (status IN ('downloaded', 'uploaded')) AS transferred,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed,
       count(status) AS total,
       coalesce(sum(size_bytes) FILTER (status IN ('downloaded', 'uploaded')), 0)::BIGINT
           AS bytes_transferred
FROM (VALUES (1, 'ingest'), (1, 'publish'), (2, 'ingest'), (2, 'publish')) stages (run_no, stage)
LEFT JOIN items USING (run_no, stage)
GROUP BY run_no, stage
