-- with: feeder_calendar, feeder_records
SELECT
    feeder_id, month, company_name,
    count(*) FILTER (table_name = 'energy_balance') AS energy_rows,
    count(*) FILTER (table_name = 'billing_collection') AS billing_rows,
    count(*) FILTER (table_name = 'meter_quality') AS meter_rows,
    CASE
        WHEN 0 IN (energy_rows, billing_rows, meter_rows) THEN 'missing'
        WHEN energy_rows + billing_rows + meter_rows > 3 THEN 'repeated'
        ELSE 'complete'
    END AS status
FROM feeder_calendar
LEFT JOIN feeder_records USING (feeder_id, month)
GROUP BY feeder_id, month, company_name
