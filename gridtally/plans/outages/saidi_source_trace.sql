-- with: oms_reports_validated, customer_base
SELECT
    oms_report_id, received_at, month, r.company_name, r.feeder_id,
    CASE
        WHEN validation_flag <> 'valid' THEN validation_flag
        WHEN f.feeder_id IS NULL THEN 'unmatched_feeder'
        ELSE 'counted'
    END AS treatment,
    f.region_type,
    customers_interrupted * reported_duration_min / nullif(total_customers, 0) / 60
        AS saidi_contribution
FROM oms_reports_validated AS r
LEFT JOIN feeders AS f
    ON f.feeder_id = if(validation_flag = 'valid', r.feeder_id, NULL) AND f.company = r.company_name
LEFT JOIN customer_base AS b ON b.company_name = f.company AND b.region_type = f.region_type
