SELECT rel_path, seq, object_key, checksum,
       (SELECT count(DISTINCT seq) FROM publish_ledger l WHERE l.rel_path = u.rel_path) AS uploads,
       rel_path IN (SELECT rel_path FROM landing_files) AS still_local
FROM uploads u
