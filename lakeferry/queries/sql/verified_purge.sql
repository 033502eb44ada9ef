SELECT rel_path,
       CASE WHEN u.checksum IS DISTINCT FROM f.checksum THEN 'ledger_differs'
            WHEN o.checksum IS NULL THEN 'object_lost'
            WHEN o.checksum <> f.checksum THEN 'object_differs'
            ELSE 'purged' END AS verdict,
       if(verdict = 'purged', f.size_bytes, 0) AS freed_bytes,
       verdict <> 'purged' AS still_local
FROM files f JOIN uploads u USING (rel_path) LEFT JOIN objects o ON o.object_key = claimed_key
