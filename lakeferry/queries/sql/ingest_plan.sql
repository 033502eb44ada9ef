SELECT request_id, data_type, year, month,
       CASE WHEN url IN (SELECT line FROM missing_urls) THEN 'known_missing'
            WHEN run_mode IS DISTINCT FROM 'full'
                 AND url IN (SELECT url FROM landing_ledger)
                 AND rel_path IN (SELECT rel_path FROM landing_files) THEN 'already_landed'
            WHEN rel_path IN (SELECT rel_path FROM publish_ledger) THEN 'already_published'
            ELSE 'fetch' END AS decision
FROM request_catalog
