-- with: scada_events_validated
WITH members AS (
    SELECT
        company, scada_event_id, feeder_id,
        time_bucket(INTERVAL 30 MINUTE, event_start) - to_minutes(unnest([0, 30])) AS window_start
    FROM scada_events_validated
    JOIN feeders USING (feeder_id)
    WHERE validation_flag = 'valid'
)
SELECT
    company AS company_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT scada_event_id) AS trips, count(DISTINCT feeder_id) AS feeders_tripped
FROM members
GROUP BY ALL
