-- with: scada_events_validated
SELECT
    feeder_id, scada_event_id, event_start, event_end, breaker_status, validation_flag,
    count(*) OVER feeder AS rows_seen
FROM scada_events_validated
WHERE feeder_id IS NOT NULL AND event_start IS NOT NULL
WINDOW feeder AS (PARTITION BY feeder_id)
QUALIFY row_number()
    OVER (feeder ORDER BY event_start DESC, received_at DESC, scada_event_id DESC) = 1
