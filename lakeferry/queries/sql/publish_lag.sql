SELECT d.event_id, d.rel_path, d.event_at AS downloaded_at, u.event_id AS upload_event_id,
       (epoch_us(u.event_at) - epoch_us(d.event_at)) // 1000000 AS lag_seconds
FROM (FROM transfer_events WHERE status = 'downloaded') d
ASOF LEFT JOIN (SELECT rel_path, checksum, event_at, min(event_id) AS event_id
                FROM transfer_events WHERE status = 'uploaded' GROUP BY ALL) u
    ON d.rel_path = u.rel_path AND d.checksum = u.checksum AND d.event_at <= u.event_at
