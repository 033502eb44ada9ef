SELECT DISTINCT ON (rel_path) rel_path, run::INT AS attempts,
       CASE WHEN error_type IS NOT NULL THEN error_type
            WHEN file_checksum IS NULL THEN 'new'
            WHEN file_checksum = a.checksum THEN 'unchanged'
            ELSE 'replaced' END AS final_reason,
       coalesce(error_type = 'missing_file', true) AS settled,
       coalesce(a.checksum, file_checksum) AS checksum
FROM (SELECT *, unnest(range(1, 6)) AS run FROM outset WHERE skip_reason IS NULL)
JOIN answers a USING (url)
WHERE run BETWEEN from_run AND to_run AND (settled OR run = 5)
ORDER BY rel_path, run
