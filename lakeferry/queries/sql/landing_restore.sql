SELECT u.rel_path, claimed_key AS object_key,
       CASE WHEN f.rel_path IS NOT NULL THEN 'present'
            WHEN o.object_key IS NULL THEN 'lost'
            WHEN lower(u.checksum) <> o.checksum THEN 'damaged'
            ELSE 'restored' END AS result,
       if(result = 'restored', o.size_bytes, 0) AS bytes_restored,
       if(result = 'restored', o.checksum, f.checksum) AS checksum,
       if(result = 'restored', o.checksum, d.checksum) AS ledger_checksum
FROM uploads u
LEFT JOIN files f ON f.rel_path = u.rel_path
LEFT JOIN objects o ON o.object_key = claimed_key
LEFT JOIN downloads d
    ON d.url = 'https://origin.example/trip-data/' || split_part(u.rel_path, '/', 2)
WHERE split_part(u.rel_path, '/', 1) = nullif(
    regexp_extract(u.rel_path, '^[^/]+/([^/]+)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet$', 1), '')
