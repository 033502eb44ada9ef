SELECT data_type, year, month, url FROM outset WHERE recorded IS NULL OR file_checksum IS NULL
