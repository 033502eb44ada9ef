SELECT data_type, year, month, url, recorded AS checksum,
       CASE WHEN recorded IS NULL THEN 'never_recorded'
            WHEN recorded = '' THEN 'invalidated'
            ELSE 'recorded' END AS ledger_state
FROM outset
