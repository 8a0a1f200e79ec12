-- with: parsed_times, parsed_numbers
SELECT
    scada_event_id, source_system, company AS company_name, feeder_id,
    began.value AS event_start, ended.value AS event_end, lasted.value AS duration_min,
    cause, breaker_status, voltage_before_kv, voltage_after_kv, received_at,
    CASE
        WHEN ended.value IS NULL THEN 'missing_end_time'
        WHEN lasted.value > 1440 THEN 'duration_above_24h'
        WHEN lasted.value <= 0 THEN 'negative_or_zero_duration'
        WHEN lasted.value IS NULL THEN 'missing_duration'
        WHEN began.value IS NULL THEN 'missing_start_time'
        ELSE 'valid'
    END AS validation_flag,
    strftime(began.value, '%Y-%m') AS month
FROM scada_events AS raw
LEFT JOIN parsed_times AS began ON began.text = raw.event_start
LEFT JOIN parsed_times AS ended ON ended.text = raw.event_end
LEFT JOIN parsed_numbers AS lasted ON lasted.text = raw.duration_min
