SELECT place, checksum, size_bytes, count(*) AS copies, size_bytes * (copies - 1) AS wasted_bytes,
       min(path) AS first_path, max(path) AS last_path
FROM places GROUP BY place, checksum, size_bytes HAVING copies > 1
