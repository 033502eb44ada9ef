SELECT object_key, rel_path, recorded_checksum, checksum AS stored_checksum,
       CASE WHEN rel_path IS NULL THEN 'unrecorded'
            WHEN checksum IS NULL THEN 'lost'
            WHEN recorded_checksum IS NULL THEN 'unverifiable'
            WHEN lower(recorded_checksum) = checksum THEN 'ok'
            ELSE 'checksum_mismatch' END AS verdict
FROM (SELECT DISTINCT ON (claimed_key) claimed_key AS object_key, rel_path,
             checksum AS recorded_checksum
      FROM uploads ORDER BY claimed_key, seq DESC)
FULL JOIN objects USING (object_key)
