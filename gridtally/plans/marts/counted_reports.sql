-- with: oms_reports_validated
-- The valid reports that name a feeder together with its registered owner.
SELECT r.*, f.region_type, customers_interrupted * reported_duration_min AS customer_minutes
FROM oms_reports_validated AS r
JOIN feeders AS f ON f.feeder_id = r.feeder_id AND f.company = r.company_name
WHERE validation_flag = 'valid'
