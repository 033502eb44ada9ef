SELECT rel_path, 'removed' AS removal, size_bytes AS freed_bytes
FROM default_publish WHERE status = 'uploaded'
