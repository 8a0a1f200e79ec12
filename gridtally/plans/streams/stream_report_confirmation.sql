-- with: scada_events_validated, oms_reports_validated
SELECT DISTINCT
    oms_report_id, r.received_at AS report_received_at,
    scada_event_id, e.received_at AS event_received_at,
    coalesce(r.feeder_id = e.feeder_id, false) AS same_feeder,
    reported_duration_min - duration_min AS duration_gap_min
FROM oms_reports_validated AS r
JOIN scada_events_validated AS e ON scada_event_id = linked_scada_event_id
WHERE r.validation_flag = 'valid'
    AND e.validation_flag = 'valid'
    AND r.received_at BETWEEN e.received_at - INTERVAL 7 DAY AND e.received_at + INTERVAL 7 DAY
