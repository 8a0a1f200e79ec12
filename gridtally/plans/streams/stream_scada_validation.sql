-- with: scada_events_validated
SELECT
    scada_event_id, received_at, company_name, feeder_id, validation_flag, month,
    if(validation_flag = 'valid', 'validated', 'quarantine') AS destination
FROM scada_events_validated
