WITH sent AS (FROM default_publish WHERE status = 'uploaded'),
final_ledger AS (
    SELECT object_key, checksum FROM sent
    UNION ALL
    SELECT object_key, checksum FROM uploads ANTI JOIN sent USING (rel_path)
),
final_objects AS (
    SELECT object_key, checksum FROM sent
    UNION ALL
    SELECT object_key, checksum FROM objects ANTI JOIN sent USING (object_key)
)
SELECT *,
       EXISTS (FROM final_ledger l WHERE l.object_key = o.object_key AND l.checksum = o.checksum)
           AS recorded,
       object_key IN (SELECT object_key FROM default_publish WHERE status <> 'uploaded')
           AS still_local
FROM final_objects o
