-- with: scada_events_upsert, oms_reports_upsert
SELECT
    oms_report_id,
    count(scada_event_id) OVER report AS candidates,
    scada_event_id,
    reported_duration_min - duration_min AS duration_gap_min
FROM oms_reports_upsert AS r
LEFT JOIN (FROM scada_events_upsert WHERE validation_flag = 'valid') AS e
    ON e.feeder_id = r.feeder_id AND event_start::DATE = outage_date
WHERE r.validation_flag = 'valid' AND coalesce(linked_scada_event_id, '') = ''
WINDOW report AS (PARTITION BY oms_report_id)
QUALIFY row_number() OVER (report ORDER BY abs(duration_gap_min), event_start, scada_event_id) = 1
