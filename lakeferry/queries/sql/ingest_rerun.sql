SELECT data_type, year, month, reason AS first_reason,
       CASE WHEN skip_reason IS NOT NULL THEN skip_reason
            WHEN fetched IS NOT NULL THEN 'already_landed'
            WHEN reason = 'missing_file' THEN 'known_missing'
            WHEN retry.error_type IS NOT NULL THEN retry.error_type
            WHEN file_checksum IS NULL THEN 'new'
            WHEN file_checksum = retry.checksum THEN 'unchanged'
            ELSE 'replaced' END AS second_reason,
       coalesce(retry.checksum, final_checksum) AS checksum,
       (status = 'failed')::BIGINT + (retry.error_type IS NOT NULL)::BIGINT AS error_records
FROM first_run r
LEFT JOIN (FROM answers WHERE 2 BETWEEN from_run AND to_run) retry
    ON retry.url = if(status = 'failed' AND reason <> 'missing_file', r.url, NULL)
