WITH failures AS (
    SELECT stage, coalesce(data_type, '') AS data_type, rel_path, event_at
    FROM transfer_events WHERE status = 'failed'
),
pauses AS (
    SELECT *,
           event_at - lag(event_at) OVER (PARTITION BY stage, data_type ORDER BY event_at) AS pause
    FROM failures
)
SELECT stage, data_type, min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) AS failures, count(DISTINCT rel_path) AS files
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                    OVER (PARTITION BY stage, data_type ORDER BY event_at) AS incident
      FROM pauses)
GROUP BY stage, data_type, incident
