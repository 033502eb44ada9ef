SELECT data_type, year, month, filename, rel_path, url FROM requested
