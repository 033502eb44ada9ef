SELECT d.rel_path,
       CASE WHEN f.checksum IS NULL THEN 'new'
            WHEN f.checksum = d.checksum THEN 'unchanged'
            ELSE 'replaced' END AS change,
       d.checksum,
       if(change = 'replaced', f.checksum, b.checksum) AS backup_checksum
FROM first_deliveries d
LEFT JOIN files f ON f.rel_path = d.rel_path
LEFT JOIN files b ON b.rel_path = d.rel_path || '.old'
