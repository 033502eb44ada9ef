SELECT url, max(seq) AS seq, arg_max(checksum, seq) AS checksum,
       arg_max(checksum, seq) FILTER (checksum <> '') AS last_good_checksum
FROM landing_ledger GROUP BY url
