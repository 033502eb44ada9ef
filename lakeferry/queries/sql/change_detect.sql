SELECT rel_path, d.checksum AS origin_checksum, f.checksum AS landed_checksum,
       CASE WHEN f.checksum IS NULL THEN 'new'
            WHEN f.checksum = d.checksum THEN 'unchanged'
            ELSE 'replaced' END AS change,
       CASE WHEN u.seq IS NULL THEN 'unpublished'
            WHEN u.checksum = d.checksum THEN 'up_to_date'
            ELSE 'outdated' END AS published_state
FROM first_deliveries d LEFT JOIN files f USING (rel_path) LEFT JOIN uploads u USING (rel_path)
