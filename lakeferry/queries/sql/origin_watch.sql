WITH polled AS (
    SELECT run_no, rel_path, error_type, a.checksum, size_bytes,
           coalesce(last_value(a.checksum IGNORE NULLS) OVER (
                        PARTITION BY rel_path ORDER BY run_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    nullif(d.checksum, '')) AS held
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM requested) r
    JOIN answers a ON a.url = r.url AND run_no BETWEEN from_run AND to_run
    LEFT JOIN downloads d ON d.url = r.url
)
SELECT run_no, rel_path,
       CASE WHEN error_type = 'missing_file' AND held IS NOT NULL THEN 'withdrawn'
            WHEN error_type IS NOT NULL THEN error_type
            WHEN held IS NULL THEN 'new'
            WHEN held = checksum THEN 'not_modified'
            ELSE 'revised' END AS finding,
       coalesce(checksum, held) AS held_tag,
       if(finding IN ('new', 'revised'), size_bytes, 0) AS body_bytes
FROM polled
