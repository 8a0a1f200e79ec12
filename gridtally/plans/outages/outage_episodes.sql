-- with: scada_events_upsert
WITH trips AS (
    SELECT
        feeder_id, event_start, event_end,
        max(event_end) OVER (
            PARTITION BY feeder_id ORDER BY event_start, scada_event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS out_until
    FROM scada_events_upsert
    WHERE validation_flag = 'valid'
        AND feeder_id IS NOT NULL
        AND date_diff('second', event_start, event_end) BETWEEN 1 AND 86400
),
assigned AS (
    SELECT
        *,
        max(event_start) FILTER (out_until IS NULL OR out_until < event_start)
            OVER (PARTITION BY feeder_id ORDER BY event_start) AS episode_start
    FROM trips
)
SELECT
    feeder_id, episode_start, max(event_end) AS episode_end, count(*) AS event_count,
    date_diff(
        'second',
        lag(max(event_end)) OVER (PARTITION BY feeder_id ORDER BY episode_start),
        episode_start
    ) AS seconds_since_previous
FROM assigned
GROUP BY feeder_id, episode_start
