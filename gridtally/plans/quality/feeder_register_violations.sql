SELECT
    rule, company AS company_name, region_type,
    count(*) AS feeder_count, min(feeder_id) AS first_feeder_id
FROM (
    SELECT 'region_outside_domain' AS rule, *
    FROM feeders
    WHERE region_type NOT IN ('Urban', 'Mixed', 'Rural')
    UNION ALL
    SELECT 'negative_customers', * FROM feeders WHERE connected_customers < 0
    UNION ALL
    SELECT 'company_in_several_regions', *
    FROM feeders
    QUALIFY count(DISTINCT region_type) OVER (PARTITION BY company) > 1
)
GROUP BY ALL
