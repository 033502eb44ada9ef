SELECT config_id, rel_path,
       row_number() OVER (PARTITION BY config_id ORDER BY split(rel_path, '/')) AS position
FROM selected
