WITH timeline AS (
    SELECT *, count(*) FILTER (status <> 'failed') OVER in_order AS streak,
           lead(event_at) OVER in_order AS next_at, lead(status) OVER in_order AS next_status
    FROM transfer_events
    WINDOW in_order AS (PARTITION BY stage, rel_path ORDER BY event_at, event_id)
)
SELECT first(event_id ORDER BY event_at, event_id) AS first_event_id, stage, rel_path,
       count(*) AS failures, min(event_at) AS started_at, max(event_at) AS last_failed_at,
       last(reason ORDER BY event_at, event_id) AS last_reason,
       last(next_at ORDER BY event_at, event_id) AS ended_at,
       last(next_status ORDER BY event_at, event_id) AS ended_by
FROM timeline WHERE status = 'failed' GROUP BY stage, rel_path, streak
