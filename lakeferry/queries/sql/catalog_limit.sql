SELECT request_id, max_entries::BIGINT AS entries, count(*) - max_entries AS left_out,
       max(rel_path) FILTER (position = max_entries) AS last_path
FROM unlimited_catalog
WHERE max_entries > 0
GROUP BY request_id, max_entries
HAVING left_out > 0
