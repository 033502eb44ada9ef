WITH moves AS (
    SELECT u.rel_path, claimed_key AS old_key, 'data/' || u.rel_path AS target,
           o.checksum AS at_old, t.checksum AS at_target,
           CASE WHEN old_key = target THEN 'in_place'
                WHEN at_old IS NULL THEN 'lost'
                WHEN at_old <> lower(u.checksum) THEN 'damaged'
                WHEN at_old <> at_target THEN 'conflict'
                WHEN at_target IS NULL AND r.object_key IS NOT NULL THEN 'failed'
                ELSE 'moved' END AS result,
           if(result = 'moved', target, old_key) AS ledger_key
    FROM uploads u
    LEFT JOIN objects o ON o.object_key = claimed_key
    LEFT JOIN objects t ON t.object_key = 'data/' || u.rel_path
    LEFT JOIN refused_puts r ON r.object_key = 'data/' || u.rel_path
),
deleted AS (
    SELECT old_key FROM moves WHERE result = 'moved'
    EXCEPT SELECT ledger_key FROM moves
    EXCEPT SELECT object_key FROM store_faults WHERE refused = 'delete'
)
SELECT rel_path, old_key, result, ledger_key,
       if(result = 'moved', at_old, at_target) AS stored_checksum,
       at_old IS NOT NULL AND old_key NOT IN (FROM deleted) AS old_exists
FROM moves
