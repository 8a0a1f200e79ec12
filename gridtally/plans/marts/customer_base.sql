SELECT
    company AS company_name, region_type,
    sum(connected_customers)::BIGINT AS total_customers, count(*) AS feeder_count
FROM feeders
GROUP BY ALL
