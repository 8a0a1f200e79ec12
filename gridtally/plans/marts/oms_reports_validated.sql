-- with: parsed_times, parsed_numbers
SELECT
    oms_report_id, linked_scada_event_id, source_system, company AS company_name, feeder_id,
    dated.value::DATE AS outage_date, hit.whole AS customers_interrupted,
    lasted.value AS reported_duration_min, planned_flag, complaints_count, received_at,
    CASE
        WHEN lasted.value > 1440 THEN 'duration_above_24h'
        WHEN lasted.value IS NULL OR lasted.value <= 0 THEN 'invalid_duration'
        WHEN hit.whole IS NULL OR hit.whole < 0 THEN 'invalid_customer_count'
        WHEN dated.value IS NULL THEN 'missing_outage_date'
        ELSE 'valid'
    END AS validation_flag,
    strftime(dated.value, '%Y-%m') AS month
FROM oms_reports AS raw
LEFT JOIN parsed_times AS dated ON dated.text = raw.outage_date
LEFT JOIN parsed_numbers AS hit ON hit.text = raw.customers_interrupted
LEFT JOIN parsed_numbers AS lasted ON lasted.text = raw.reported_duration_min
