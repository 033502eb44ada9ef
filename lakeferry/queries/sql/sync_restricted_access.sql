WITH ingested AS (
    SELECT rel_path, fetched,
           if(reason IN ('unchanged', 'replaced') AND starts_with(file_checksum, '0'),
              'unknown', reason) AS reason
    FROM first_run
),
present AS (
    SELECT rel_path, coalesce(fetched, checksum) AS landed,
           fetched IS NULL AND starts_with(checksum, '0') AS unreadable
    FROM files FULL JOIN (FROM ingested WHERE reason IN ('new', 'replaced')) USING (rel_path)
    WHERE ends_with(rel_path, '.parquet')
),
sent AS (
    SELECT rel_path, landed,
           CASE WHEN unreadable THEN 'unreadable'
                WHEN checksum = landed THEN 'already_published'
                WHEN 'data/' || rel_path IN (FROM refused_puts) THEN 'store_error'
                ELSE 'uploaded' END AS reason
    FROM present LEFT JOIN uploads USING (rel_path)
)
SELECT stage, r.rel_path, r.reason, coalesce(s.landed, o.checksum) AS stored_checksum
FROM (SELECT 'ingest' AS stage, rel_path, reason FROM ingested
      UNION ALL SELECT 'publish', rel_path, reason FROM sent) r
LEFT JOIN sent s ON s.rel_path = r.rel_path AND s.reason = 'uploaded'
LEFT JOIN objects o ON o.object_key = 'data/' || r.rel_path
