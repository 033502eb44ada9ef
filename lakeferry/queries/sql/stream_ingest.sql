SELECT rel_path, requests,
       CASE WHEN reason IN ('known_missing', 'missing_file') THEN 'missing'
            WHEN reason = 'already_published' THEN 'published'
            WHEN status = 'failed' THEN 'failing'
            ELSE 'landed' END AS final_state,
       final_checksum AS checksum, backup_checksum
FROM first_run
