-- with: outage_episodes
-- A month's peak is reached when an episode starts or when the month does.
WITH outages AS (
    SELECT company AS company_name, connected_customers, episode_start, episode_end
    FROM outage_episodes
    JOIN feeders USING (feeder_id)
),
moments AS (
    SELECT company_name, episode_start AS moment FROM outages
    UNION
    SELECT company_name, date_trunc('month', episode_end)::TIMESTAMP FROM outages
)
SELECT
    m.company_name, strftime(moment, '%Y-%m') AS month, count(*) AS peak_feeders_out,
    moment AS peak_at, sum(connected_customers)::BIGINT AS customers_exposed
FROM moments AS m
JOIN outages AS o
    ON o.company_name = m.company_name AND episode_start <= moment AND moment < episode_end
GROUP BY m.company_name, moment
QUALIFY row_number() OVER (PARTITION BY m.company_name, month ORDER BY count(*) DESC, moment) = 1
