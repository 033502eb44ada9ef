SELECT rel_path,
       CASE WHEN earlier.seq IS NULL THEN 'added'
            WHEN lower(earlier.checksum) IS DISTINCT FROM lower(u.checksum) THEN 'content_changed'
            WHEN earlier.object_key IS DISTINCT FROM u.object_key THEN 'key_changed' END AS change,
       u.object_key, earlier.checksum AS old_checksum, u.checksum AS new_checksum
FROM uploads u
LEFT JOIN (SELECT DISTINCT ON (rel_path) * FROM publish_ledger
           WHERE recorded_at < TIMESTAMP '2025-11-01' ORDER BY rel_path, seq DESC) earlier
    USING (rel_path)
WHERE change IS NOT NULL
