SELECT url, seq, checksum,
       CASE WHEN recorded_at < TIMESTAMP '2025-11-01' THEN 'kept'
            WHEN url IN (SELECT url FROM landing_ledger WHERE recorded_at < TIMESTAMP '2025-11-01')
                THEN 'updated'
            ELSE 'inserted' END AS change
FROM downloads
