SELECT rel_path, object_key, checksum, status, stored_checksum, ledger_checksum
FROM default_publish WHERE status <> 'not_selected'
