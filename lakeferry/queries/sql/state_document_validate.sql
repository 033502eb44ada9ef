SELECT *, bool_or(action = 'abort') OVER (PARTITION BY data_dir) AS dir_blocked
FROM (SELECT state_id, data_dir, verdict,
             CASE WHEN verdict = 'ok' THEN 'load'
                  WHEN verdict = 'unknown_file' THEN 'ignore'
                  WHEN file_name = '.push_manifest.json' THEN 'abort'
                  WHEN file_name = '.download_state.json' AND verdict = 'unreadable' THEN 'abort'
                  ELSE 'treat_as_empty' END AS action
      FROM judged_documents)
