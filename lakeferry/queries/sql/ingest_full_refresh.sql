SELECT data_type, year, month, status, reason, final_checksum AS checksum, backup_checksum,
       fetched AS ledger_checksum
FROM first_runs WHERE run_kind = 'full'
