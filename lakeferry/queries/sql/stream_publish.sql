SELECT rel_path, arrivals, latest_run, if(refused, 'failed', 'published') AS status,
       if(refused, NULL, newest) AS stored_checksum, if(refused, NULL, newest) AS ledger_checksum
FROM (SELECT rel_path, count(*) AS arrivals, max(from_run) AS latest_run,
             arg_max(checksum, from_run) AS newest,
             'data/' || rel_path IN (FROM refused_puts) AS refused
      FROM responses JOIN named_partitions USING (url)
      WHERE error_type IS NULL GROUP BY rel_path)
