SELECT run_id,
       count(*) FILTER (status = 'downloaded') AS downloaded,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed,
       downloaded + skipped + failed AS total,
       coalesce(sum(size_bytes) FILTER (status = 'downloaded'), 0)::BIGINT AS bytes_downloaded,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM transfer_events WHERE stage = 'ingest' GROUP BY run_id
