SELECT url, checksum AS checksum_before, fetched AS checksum_after
FROM downloads
FULL JOIN (SELECT url, fetched FROM first_runs WHERE run_kind = 'full' AND fetched IS NOT NULL)
    USING (url)
