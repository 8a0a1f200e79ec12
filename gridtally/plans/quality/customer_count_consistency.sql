-- with: oms_reports_upsert, latest_meter
WITH counts AS (
    SELECT
        feeder_id, company AS company_name, connected_customers,
        (
            SELECT count(*) FROM oms_reports_upsert AS r
            WHERE r.feeder_id = f.feeder_id
                AND validation_flag = 'valid'
                AND customers_interrupted > f.connected_customers
        ) AS reports_above_connected,
        (
            SELECT count(*) FROM latest_meter AS m
            WHERE m.feeder_id = f.feeder_id AND expected_meter_reads <> f.connected_customers
        ) AS meter_months_differing,
        (
            SELECT count(*) FROM customer_master AS c WHERE c.feeder_id = f.feeder_id AND active = 1
        ) AS active_listed
    FROM feeders AS f
)
SELECT
    *,
    reports_above_connected + meter_months_differing = 0 AND active_listed <= connected_customers
        AS consistent
FROM counts
