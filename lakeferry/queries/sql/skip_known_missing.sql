SELECT data_type, year, month, url FROM outset WHERE NOT known_missing
