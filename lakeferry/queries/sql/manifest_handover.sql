SELECT p.rel_path,
       if(u.seq IS NOT NULL, 'already_published', coalesce(a.error_type, 'new')) AS reason,
       u.object_key AS manifest_key, u.checksum AS manifest_checksum,
       if(reason = 'new', a.checksum, NULL) AS checksum
FROM requested p
JOIN first_answers a USING (url)
LEFT JOIN uploads u ON u.rel_path = p.rel_path
