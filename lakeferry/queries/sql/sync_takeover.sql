SELECT rel_path,
       coalesce(later.error_type,
                CASE WHEN stalled.checksum IS NULL THEN 'new'
                     WHEN stalled.checksum = later.checksum THEN 'unchanged'
                     ELSE 'replaced' END) AS reason,
       later.checksum AS ledger_checksum,
       reason = 'missing_file' AS known_missing,
       if('data/' || rel_path IN (FROM refused_puts),
          NULL, coalesce(later.checksum, stalled.checksum)) AS stored_checksum
FROM requested
JOIN first_answers stalled USING (url)
JOIN (FROM answers WHERE 2 BETWEEN from_run AND to_run) later USING (url)
