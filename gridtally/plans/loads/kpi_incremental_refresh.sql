-- with: kpi_monthly_company, feeder_records
WITH arrivals AS (
    SELECT month, company_name, received_at FROM scada_events_validated
    UNION ALL SELECT month, company_name, received_at FROM oms_reports_validated
    UNION ALL SELECT month, company, received_at FROM feeder_records
)
SELECT
    *,
    EXISTS (
        FROM arrivals
        WHERE arrivals.month = mart.month
            AND arrivals.company_name = mart.company_name
            AND arrivals.received_at >= TIMESTAMP '2025-10-06'
    ) AS refreshed
FROM kpi_monthly_company AS mart
