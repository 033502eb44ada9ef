SELECT config_id, rel_path, key_lead || rel_path AS object_key,
       if(lower(split(rel_path, '/')[-1]) LIKE '_%.parquet',
          'application/x-parquet', 'application/octet-stream') AS content_type,
       CASE WHEN overwrite_all THEN 'overwrite'
            WHEN u.seq IS NULL THEN 'new'
            WHEN u.checksum = f.checksum THEN 'skip'
            ELSE 'changed' END AS decision
FROM selected JOIN configs USING (config_id) JOIN files f USING (rel_path)
LEFT JOIN uploads u USING (rel_path)
