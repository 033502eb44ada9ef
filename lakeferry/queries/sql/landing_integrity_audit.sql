SELECT rel_path, d.checksum AS recorded_checksum, f.checksum AS actual_checksum,
       CASE WHEN f.checksum IS NULL
                THEN if(rel_path IN (SELECT rel_path FROM publish_ledger), 'purged', 'vanished')
            WHEN d.checksum IS NULL THEN 'untracked'
            WHEN d.checksum = '' THEN 'invalidated'
            WHEN lower(d.checksum) = f.checksum THEN 'ok'
            ELSE 'checksum_mismatch' END AS verdict
FROM named_partitions LEFT JOIN downloads d USING (url) LEFT JOIN files f USING (rel_path)
WHERE coalesce(d.checksum, f.checksum) IS NOT NULL
