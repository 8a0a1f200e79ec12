-- with: scada_events_validated, oms_reports_validated
SELECT
    month, company_name,
    count(*) FILTER (source = 'scada') AS scada_records,
    count(*) FILTER (source = 'scada' AND validation_flag = 'valid') AS valid_scada_records,
    valid_scada_records / nullif(scada_records, 0) * 100 AS scada_validity_pct,
    count(*) FILTER (source = 'oms') AS oms_records,
    count(*) FILTER (source = 'oms' AND validation_flag = 'valid') AS valid_oms_records,
    valid_oms_records / nullif(oms_records, 0) * 100 AS oms_validity_pct
FROM (
    SELECT 'scada' AS source, month, company_name, validation_flag FROM scada_events_validated
    UNION ALL
    SELECT 'oms', month, company_name, validation_flag FROM oms_reports_validated
)
GROUP BY month, company_name
