SELECT row_number() OVER (ORDER BY company_name, region_type) AS company_id, *
FROM (SELECT DISTINCT company AS company_name, region_type FROM feeders)
