SELECT url, checksum AS checksum_before,
       coalesce(NOT known_missing AND file_checksum IS NULL, false) AS vanished,
       if(vanished, '', checksum) AS checksum_after
FROM downloads LEFT JOIN outset USING (url)
