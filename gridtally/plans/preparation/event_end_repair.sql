-- with: scada_events_validated
SELECT
    scada_event_id, received_at, event_start,
    least(greatest(trunc(duration_min), 5), 720)::BIGINT AS minutes_used,
    minutes_used <> duration_min AS adjusted,
    strftime(event_start + to_minutes(minutes_used), '%Y-%m-%d %H:%M:%S') AS event_end
FROM scada_events_validated AS e
WHERE e.event_end IS NULL AND event_start IS NOT NULL AND duration_min IS NOT NULL
