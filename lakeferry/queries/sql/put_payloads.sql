SELECT object_key,
       CASE WHEN r.object_key IS NOT NULL THEN 'failed'
            WHEN o.checksum IS NULL THEN 'created'
            ELSE 'replaced' END AS put_result,
       if(put_result = 'failed', o.size_bytes, d.size_bytes) AS size_bytes,
       if(put_result = 'failed', o.checksum, d.checksum) AS checksum,
       if(put_result = 'failed', o.content_type, 'application/octet-stream') AS content_type
FROM (SELECT *, 'data/' || rel_path AS object_key FROM first_deliveries) d
LEFT JOIN refused_puts r USING (object_key)
LEFT JOIN objects o USING (object_key)
