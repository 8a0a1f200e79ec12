-- with: fact_monthly_outages
WITH outages AS (
    SELECT DISTINCT
        month, company_name, region_type,
        feeder_id, outage_date, customers_interrupted, reported_duration_min
    FROM counted_reports
    JOIN (SELECT oms_report_id, max(received_at) AS received_at FROM oms_reports GROUP BY ALL)
        USING (oms_report_id, received_at)
)
SELECT
    month, company_name, region_type, outage_events,
    count(feeder_id) AS distinct_outages,
    max(customer_minutes_interrupted) / nullif(max(total_customers), 0) / 60 AS saidi_reported,
    coalesce(sum(customers_interrupted * reported_duration_min), 0)
        / nullif(max(total_customers), 0) / 60 AS saidi_deduplicated
FROM fact_monthly_outages
LEFT JOIN outages USING (month, company_name, region_type)
GROUP BY ALL
