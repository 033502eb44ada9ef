SELECT rel_path, wave,
       coalesce(error_type, if(r.object_key IS NULL, 'published', 'upload_failed')) AS outcome,
       if(outcome = 'published', a.checksum, o.checksum) AS stored_checksum,
       outcome <> 'published' AND coalesce(a.checksum, file_checksum) IS NOT NULL AS still_local
FROM (SELECT *, ((row_number() OVER (PARTITION BY data_type ORDER BY year, month) + 11) // 12)::INT
                    AS wave
      FROM outset WHERE skip_reason IS NULL) p
JOIN answers a ON a.url = p.url AND wave BETWEEN from_run AND to_run
LEFT JOIN refused_puts r ON r.object_key = 'data/' || rel_path
LEFT JOIN objects o ON o.object_key = 'data/' || rel_path
