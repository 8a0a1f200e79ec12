-- with: scada_events_upsert
SELECT
    printf('OMS-%08d', row_number() OVER (ORDER BY scada_event_id)) AS oms_report_id,
    scada_event_id AS linked_scada_event_id, company AS company_name, feeder_id,
    connected_customers, event_start::DATE AS outage_date, duration_min AS reported_duration_min,
    if(cause = 'Planned maintenance', 1, 0)::BIGINT AS planned_flag
FROM scada_events_upsert AS e
JOIN feeders USING (feeder_id)
WHERE NOT EXISTS (FROM oms_reports AS r WHERE r.linked_scada_event_id = e.scada_event_id)
