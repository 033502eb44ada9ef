SELECT rel_path, 'data/' || rel_path AS object_key,
       if(lower(split(rel_path, '/')[-1]) LIKE '_%.parquet',
          'application/x-parquet', 'application/octet-stream') AS content_type,
       if(r.object_key IS NULL, 'uploaded', 'failed') AS status,
       if(r.object_key IS NULL, f.checksum, o.checksum) AS stored_checksum
FROM files f
LEFT JOIN objects o ON o.object_key = 'data/' || rel_path
LEFT JOIN refused_puts r ON r.object_key = 'data/' || rel_path
WHERE NOT (ends_with(rel_path, '.tmp') OR ends_with(rel_path, '.old') OR contains(rel_path, '/tmp/')
           OR split(rel_path, '/')[-1] = '.upload_state.json')
