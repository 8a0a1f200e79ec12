-- with: outage_episodes, feeder_calendar
WITH months AS (SELECT *, first_moment + INTERVAL 1 MONTH AS next_month FROM feeder_calendar)
SELECT
    m.feeder_id, month, company_name,
    count(*) FILTER (episode_start >= first_moment) AS episodes_started,
    coalesce(
        sum(epoch(least(episode_end, next_month) - greatest(episode_start, first_moment)))
            FILTER (episode_start IS NOT NULL),
        0
    )::BIGINT AS outage_seconds,
    (1 - outage_seconds / date_diff('second', first_moment, next_month)) * 100 AS availability_pct
FROM months AS m
LEFT JOIN outage_episodes AS e
    ON e.feeder_id = m.feeder_id AND episode_start < next_month AND episode_end > first_moment
GROUP BY m.feeder_id, month, company_name, first_moment, next_month
