-- with: feeder_records
SELECT
    table_name, r.feeder_id, r.company AS company_name,
    if(f.feeder_id IS NULL, 'unknown_feeder', 'company_mismatch') AS problem,
    f.company AS registered_company, count(*) AS row_count
FROM feeder_records AS r
LEFT JOIN feeders AS f ON f.feeder_id = r.feeder_id
WHERE r.feeder_id IS NOT NULL AND (f.feeder_id IS NULL OR r.company IS DISTINCT FROM f.company)
GROUP BY ALL
