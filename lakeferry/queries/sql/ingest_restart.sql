WITH written AS (
    SELECT rel_path, fetched_bytes AS size_bytes, fetched AS checksum
    FROM first_run WHERE fetched IS NOT NULL
    UNION ALL
    SELECT rel_path || '.old', size_bytes, checksum
    FROM first_run JOIN files USING (rel_path) WHERE reason = 'replaced'
)
FROM written
UNION ALL
FROM files
WHERE rel_path NOT IN (SELECT rel_path FROM written)
  AND rel_path NOT IN (SELECT rel_path || '.download.tmp' FROM outset WHERE skip_reason IS NULL)
