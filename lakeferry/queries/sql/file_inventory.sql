SELECT f.*,
       CASE f.rel_path WHEN p.rel_path THEN 'partition'
                       WHEN p.rel_path || '.old' THEN 'backup'
                       WHEN p.rel_path || '.download.tmp' THEN 'temporary'
                       ELSE 'other' END AS kind,
       data_type, year, month
FROM files f
LEFT JOIN named_partitions p
    ON p.rel_path = regexp_replace(f.rel_path, '\.(old|download\.tmp)$', '')
