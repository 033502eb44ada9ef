SELECT request_id, len(names) AS datasets,
       (SELECT count(*) FROM unlimited_catalog c WHERE c.request_id = r.request_id)
           AS unlimited_entries,
       max_entries < 0 AS rejected,
       (SELECT count(*) FROM request_catalog c WHERE c.request_id = r.request_id) AS entries,
       if(run_mode = 'full', 'full', 'incremental') AS effective_mode
FROM request_terms r
