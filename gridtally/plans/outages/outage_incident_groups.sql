-- with: oms_reports_upsert
WITH RECURSIVE taken AS (FROM oms_reports_upsert WHERE validation_flag = 'valid'),
neighbours (one, other) AS (
    SELECT a.oms_report_id, b.oms_report_id
    FROM taken AS a JOIN taken AS b USING (feeder_id, outage_date)
    UNION
    SELECT a.oms_report_id, b.oms_report_id
    FROM taken AS a JOIN taken AS b USING (linked_scada_event_id)
    WHERE linked_scada_event_id <> ''
),
reached (origin, member) AS (
    SELECT oms_report_id, oms_report_id FROM taken
    UNION
    SELECT origin, other FROM reached JOIN neighbours ON one = member
)
SELECT
    origin AS oms_report_id, min(member) AS incident_id,
    count(*) AS incident_reports, count(DISTINCT feeder_id) AS incident_feeders
FROM reached
JOIN taken ON taken.oms_report_id = member
GROUP BY origin
