SELECT *, if(size_bytes < median_bytes, 'too_small', 'too_large') AS flag
FROM (SELECT object_key, data_type, size_bytes,
             median(size_bytes::DOUBLE) OVER (PARTITION BY data_type) AS median_bytes
      FROM monthly_objects)
WHERE size_bytes < median_bytes / 2 OR size_bytes > median_bytes * 2
