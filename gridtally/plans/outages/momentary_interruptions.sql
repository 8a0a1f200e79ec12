-- with: outage_episodes, customer_base
WITH classified AS (
    SELECT
        strftime(episode_start, '%Y-%m') AS month, company AS company_name, region_type,
        connected_customers, episode_end <= episode_start + INTERVAL 300 SECOND AS is_momentary
    FROM outage_episodes
    JOIN feeders USING (feeder_id)
)
SELECT
    month, company_name, region_type,
    count(*) FILTER (is_momentary) AS momentary_episodes,
    count(*) FILTER (NOT is_momentary) AS sustained_episodes,
    sum(if(is_momentary, connected_customers, 0))::BIGINT AS momentary_customer_interruptions,
    total_customers,
    momentary_customer_interruptions / nullif(total_customers, 0)
        AS maifi_interruptions_per_customer
FROM classified
JOIN customer_base USING (company_name, region_type)
GROUP BY month, company_name, region_type, total_customers
