SELECT line_id, problem, r.* EXCLUDE (line_id)
FROM (SELECT line_id, problem FROM log_lines) LEFT JOIN log_records r USING (line_id)
