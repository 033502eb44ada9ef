SELECT run_no, url, error_type, detail
FROM (SELECT *, unnest([1, 2]) AS run_no FROM answers)
WHERE run_no BETWEEN from_run AND to_run
  AND error_type IS NOT NULL
  AND url IN (SELECT url FROM origin_responses)
