SELECT f.rel_path,
       CASE WHEN ends_with(f.rel_path, '.download.tmp') THEN 'deleted'
            WHEN orphan.rel_path IS NOT NULL THEN 'restored'
            ELSE 'kept' END AS action,
       if(action = 'deleted', NULL, coalesce(orphan.rel_path, f.rel_path)) AS final_path,
       if(action = 'deleted', NULL, checksum) AS checksum
FROM files f
LEFT JOIN (FROM named_partitions
           ANTI JOIN landing_files USING (rel_path)
           ANTI JOIN publish_ledger USING (rel_path)) orphan
    ON orphan.rel_path || '.old' = f.rel_path
