SELECT rel_path, 'data/' || rel_path AS object_key,
       if(lower(split(rel_path, '/')[-1]) LIKE '_%.parquet',
          'application/x-parquet', 'application/octet-stream') AS content_type
FROM landing_files
