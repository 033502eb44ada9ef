SELECT rel_path, key AS object_key, if(refused, 'failed', 'uploaded') AS status,
       if(refused, NULL, size_bytes) AS size_bytes, if(refused, NULL, checksum) AS stored_checksum
FROM (SELECT *, 'data/' || rel_path AS key, key IN (FROM refused_puts) AS refused FROM files)
WHERE ends_with(rel_path, '.parquet')
