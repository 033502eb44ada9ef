WITH repairs AS (
    SELECT u.rel_path, seq, claimed_key, f.checksum AS local_checksum, o.checksum AS earlier,
           if(o.checksum IS NULL, 'lost', 'checksum_mismatch') AS problem,
           CASE WHEN NOT coalesce(f.checksum = lower(u.checksum), false) THEN 'withdrawn'
                WHEN claimed_key IN (FROM refused_puts) THEN 'failed'
                ELSE 'reuploaded' END AS action
    FROM uploads u
    LEFT JOIN objects o ON o.object_key = claimed_key
    LEFT JOIN files f ON f.rel_path = u.rel_path
    WHERE o.checksum IS NULL OR o.checksum <> lower(u.checksum)
)
SELECT rel_path, claimed_key AS object_key, problem, action,
       coalesce(arg_max(local_checksum, seq) FILTER (action = 'reuploaded')
                    OVER (PARTITION BY claimed_key), earlier) AS stored_checksum
FROM repairs
