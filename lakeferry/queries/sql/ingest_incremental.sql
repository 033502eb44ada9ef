SELECT data_type, year, month, status, reason, final_checksum AS checksum, backup_checksum,
       CASE WHEN fetched IS NOT NULL THEN fetched
            WHEN recorded IS NOT NULL AND NOT known_missing AND file_checksum IS NULL THEN ''
            ELSE recorded END AS ledger_checksum
FROM first_run
