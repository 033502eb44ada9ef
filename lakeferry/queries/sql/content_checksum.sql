SELECT place, path, size_bytes, checksum FROM places
