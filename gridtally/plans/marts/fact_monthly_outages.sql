-- with: counted_reports, customer_base
SELECT
    month, company_name, region_type,
    count(*) AS outage_events,
    sum(customers_interrupted)::BIGINT AS interrupted_customers,
    sum(customer_minutes) AS customer_minutes_interrupted,
    coalesce(sum(planned_flag), 0)::BIGINT AS planned_events,
    coalesce(sum(complaints_count), 0)::BIGINT AS complaints_count,
    total_customers, feeder_count
FROM counted_reports
JOIN customer_base USING (company_name, region_type)
GROUP BY ALL
