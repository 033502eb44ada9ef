SELECT *
FROM (SELECT event_id, rel_path, event_at AS downloaded_at, event_at + INTERVAL 24 HOURS AS due_at
      FROM transfer_events WHERE status = 'downloaded') d
WHERE due_at < (SELECT max(event_at) FROM transfer_log)
  AND NOT EXISTS (FROM transfer_events p
                  WHERE p.rel_path = d.rel_path AND stage = 'publish'
                    AND status IN ('uploaded', 'skipped')
                    AND event_at BETWEEN downloaded_at AND due_at)
