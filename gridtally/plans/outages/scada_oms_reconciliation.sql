-- with: scada_events_upsert, oms_reports_upsert
SELECT
    oms_report_id, scada_event_id,
    CASE
        WHEN oms_report_id IS NULL THEN 'unreported_event'
        WHEN coalesce(linked_scada_event_id, '') = '' THEN 'unlinked'
        WHEN scada_event_id IS NULL THEN 'unknown_event'
        WHEN coalesce(r.feeder_id <> e.feeder_id, true) THEN 'feeder_mismatch'
        WHEN coalesce(outage_date <> event_start::DATE, true) THEN 'date_mismatch'
        ELSE 'matched'
    END AS status,
    CASE WHEN r.validation_flag = 'valid' AND e.validation_flag = 'valid'
        THEN reported_duration_min - duration_min
    END AS duration_gap_min
FROM oms_reports_upsert AS r
FULL JOIN scada_events_upsert AS e ON scada_event_id = nullif(linked_scada_event_id, '')
