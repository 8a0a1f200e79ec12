-- with: counted_reports, customer_base
WITH running AS (
    SELECT
        month, company_name, region_type,
        received_at AS breached_at,
        sum(customer_minutes) OVER (whole_month ORDER BY received_at) / total_customers / 60
            AS saidi_at_breach,
        count(*) OVER (whole_month ORDER BY received_at) AS reports_at_breach,
        sum(customer_minutes) OVER whole_month / total_customers / 60 AS saidi_final
    FROM counted_reports
    JOIN customer_base USING (company_name, region_type)
    WHERE total_customers > 0
    WINDOW whole_month AS (PARTITION BY month, company_name, region_type)
)
SELECT *
FROM running
WHERE saidi_at_breach > 1.2e0
QUALIFY row_number() OVER (PARTITION BY month, company_name, region_type ORDER BY breached_at) = 1
