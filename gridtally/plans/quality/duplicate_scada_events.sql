-- with: scada_events_upsert
SELECT
    scada_event_id, feeder_id, event_start,
    first_value(scada_event_id) OVER (trip ORDER BY validation_flag <> 'valid', scada_event_id)
        AS kept_event_id,
    count(*) OVER trip AS group_size
FROM scada_events_upsert
WHERE feeder_id IS NOT NULL AND event_start IS NOT NULL
WINDOW trip AS (PARTITION BY feeder_id, event_start)
QUALIFY scada_event_id <> kept_event_id
