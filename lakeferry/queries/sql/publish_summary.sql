SELECT run_id,
       count(*) FILTER (status = 'uploaded') AS uploaded,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed,
       uploaded + skipped + failed AS total,
       coalesce(string_agg(rel_path, chr(10) ORDER BY split(rel_path, '/'))
                    FILTER (status = 'uploaded' AND occurrence = 1), '') AS uploaded_files
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, status, rel_path) AS occurrence
      FROM transfer_events WHERE stage = 'publish')
GROUP BY run_id
