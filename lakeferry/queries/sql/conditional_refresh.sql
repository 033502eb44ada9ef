WITH refreshed AS (
    SELECT rel_path, earlier.checksum AS landed, later.checksum AS fetched, later.size_bytes,
           CASE WHEN earlier.error_type = 'missing_file' THEN 'known_missing'
                WHEN later.error_type IS NOT NULL THEN later.error_type
                WHEN landed IS NULL THEN 'new'
                WHEN landed = fetched THEN 'not_modified'
                ELSE 'replaced' END AS reason
    FROM requested r
    JOIN first_answers earlier ON earlier.url = r.url
    LEFT JOIN (FROM answers WHERE 2 BETWEEN from_run AND to_run) later
        ON later.url = if(earlier.error_type = 'missing_file', NULL, r.url)
)
SELECT rel_path, reason,
       if(reason IN ('new', 'replaced'), size_bytes, 0) AS body_bytes,
       coalesce(fetched, landed) AS checksum,
       if(reason = 'replaced', landed, NULL) AS backup_checksum,
       fetched AS ledger_checksum
FROM refreshed
