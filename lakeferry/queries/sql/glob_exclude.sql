SELECT unnest((SELECT list(config_id) FROM configs)) AS config_id, rel_path FROM landing_files
EXCEPT
FROM excluded
