SELECT url, http_status, error_class, error_type IS NULL AS fetched, size_bytes, checksum
FROM first_answers WHERE url IN (SELECT url FROM origin_responses)
