-- The key, owner, feeder and arrival of every row of the six raw tables that point to a feeder.
SELECT
    'customer_master' AS table_name, customer_id AS record_id, NULL::VARCHAR AS month,
    company, feeder_id, NULL::TIMESTAMP AS received_at
FROM customer_master
UNION ALL
SELECT 'scada_events', scada_event_id, NULL, company, feeder_id, received_at FROM scada_events
UNION ALL
SELECT 'oms_reports', oms_report_id, NULL, company, feeder_id, received_at FROM oms_reports
UNION ALL
SELECT 'energy_balance', feeder_id, month, company, feeder_id, received_at FROM energy_balance
UNION ALL
SELECT 'billing_collection', feeder_id, month, company, feeder_id, received_at
FROM billing_collection
UNION ALL
SELECT 'meter_quality', feeder_id, month, company, feeder_id, received_at FROM meter_quality
