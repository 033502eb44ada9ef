SELECT request_id, position, data_type, year, month, filename, rel_path, url FROM request_catalog
