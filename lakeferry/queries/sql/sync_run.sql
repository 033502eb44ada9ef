SELECT rel_path, ingest_status, publish_status,
       if(publish_status = 'uploaded', sent, checksum) AS stored_checksum,
       coalesce(publish_status <> 'uploaded', false) AS still_local
FROM (SELECT rel_path, i.status AS ingest_status, p.status AS publish_status, p.checksum AS sent
      FROM first_run i FULL JOIN synced_publish p USING (rel_path))
LEFT JOIN objects ON object_key = 'data/' || rel_path
