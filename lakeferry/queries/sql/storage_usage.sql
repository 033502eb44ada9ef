SELECT place, left(path, width) AS folder, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
       sum(if(ends_with(path, '.old') OR ends_with(path, '.download.tmp'), size_bytes, 0))::BIGINT
           AS leftover_bytes
FROM (SELECT *, unnest(range(0, len(path) + 1)) AS width FROM places)
WHERE width = 0 OR path[width] = '/'
GROUP BY ALL
