SELECT object_key,
       CASE WHEN refused IS NOT NULL THEN 'failed'
            WHEN size_bytes IS NULL THEN 'absent'
            ELSE 'deleted' END AS delete_result,
       if(delete_result = 'deleted', size_bytes, 0) AS freed_bytes,
       delete_result = 'failed' AND size_bytes IS NOT NULL AS exists_after
FROM (SELECT object_key FROM store_objects UNION SELECT 'data/' || rel_path FROM landing_files)
LEFT JOIN objects USING (object_key)
LEFT JOIN (SELECT DISTINCT * FROM store_faults WHERE refused = 'delete') USING (object_key)
WHERE ends_with(object_key, '.old') OR ends_with(object_key, '.download.tmp')
