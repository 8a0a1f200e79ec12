-- with: screened_records, oms_reports_validated
WITH register AS (FROM screened_feeders WHERE outcome = 'accepted'),
staged AS (FROM screened_records WHERE outcome = 'accepted'),
activity AS (
    SELECT month, company, feeder_id FROM staged WHERE table_name = 'energy_balance'
    UNION
    SELECT r.month, s.company, s.feeder_id
    FROM staged AS s
    JOIN oms_reports_validated AS r
        ON r.oms_report_id = s.record_id AND r.received_at = s.received_at
    WHERE s.table_name = 'oms_reports' AND r.validation_flag = 'valid'
),
mart AS (SELECT DISTINCT month, company FROM activity JOIN register USING (company, feeder_id))
SELECT 'companies' AS table_name, count(DISTINCT company) AS row_count FROM register
UNION ALL SELECT 'feeders', count(*) FROM register
UNION ALL SELECT 'scada_raw', count(*) FROM staged WHERE table_name = 'scada_events'
UNION ALL SELECT 'oms_raw', count(*) FROM staged WHERE table_name = 'oms_reports'
UNION ALL SELECT 'monthly_kpis', count(*) FROM mart
UNION ALL SELECT 'benchmark', count(DISTINCT company) FROM mart
