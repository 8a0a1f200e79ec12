WITH combinations AS (
    SELECT
        month, company AS company_name, region_type,
        CASE WHEN isfinite(COLUMNS('_mwh$|_egp_m$')) THEN COLUMNS('_mwh$|_egp_m$') END,
        expected_meter_reads, actual_meter_reads, estimated_reads, manual_corrections,
        billing_records_count, billing_error_count, connected_customers AS total_customers
    FROM energy_balance
    LEFT JOIN billing_collection USING (month, company, feeder_id)
    LEFT JOIN meter_quality USING (month, company, feeder_id)
    JOIN feeders USING (company, feeder_id)
)
SELECT
    month, company_name, region_type,
    coalesce(sum(COLUMNS('_mwh$|_egp_m$')), 0),
    coalesce(sum(COLUMNS('_(reads|corrections|count|customers)$')), 0)::BIGINT
FROM combinations
GROUP BY month, company_name, region_type
