-- with: counted_reports, customer_base
SELECT
    month, company_name, region_type,
    CASE planned_flag WHEN 1 THEN 'planned' WHEN 0 THEN 'unplanned' ELSE 'unstated' END
        AS outage_kind,
    count(*) AS outage_events,
    sum(customer_minutes) / nullif(max(total_customers), 0) / 60 AS saidi_hours_per_customer,
    sum(customers_interrupted) / nullif(max(total_customers), 0) AS saifi_interruptions_per_customer
FROM counted_reports
JOIN customer_base USING (company_name, region_type)
GROUP BY ALL
