SELECT rel_path, status, status <> 'uploaded' AS still_local, stored_checksum FROM default_publish
