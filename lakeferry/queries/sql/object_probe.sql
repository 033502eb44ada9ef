SELECT object_key,
       CASE WHEN refused IS NOT NULL THEN 'error'
            WHEN checksum IS NULL THEN 'absent'
            ELSE 'present' END AS probe_result,
       if(probe_result = 'present', size_bytes, NULL) AS size_bytes,
       if(probe_result = 'present', content_type, NULL) AS content_type
FROM (SELECT 'data/' || rel_path AS object_key FROM requested)
LEFT JOIN objects USING (object_key)
LEFT JOIN (SELECT DISTINCT * FROM store_faults WHERE refused = 'head') USING (object_key)
