-- with: scada_events_validated
WITH trips AS (
    SELECT
        feeder_id, event_start,
        event_start - lag(event_start) OVER (PARTITION BY feeder_id ORDER BY event_start) AS pause
    FROM scada_events_validated
    WHERE feeder_id IS NOT NULL AND event_start IS NOT NULL
    GROUP BY feeder_id, event_start
),
assigned AS (
    SELECT
        *,
        max(event_start) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY feeder_id ORDER BY event_start) AS first_start
    FROM trips
)
SELECT feeder_id, first_start, max(event_start) AS last_start, count(*) AS trips
FROM assigned
GROUP BY ALL
HAVING count(*) >= 3
