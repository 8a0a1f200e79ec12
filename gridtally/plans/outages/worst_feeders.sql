-- with: counted_reports
WITH totals AS (
    SELECT
        company_name, year(outage_date) AS year, feeder_id,
        count(*) AS outage_events, sum(customer_minutes) AS customer_minutes
    FROM counted_reports
    GROUP BY ALL
)
SELECT
    company_name, year,
    row_number() OVER (company_year ORDER BY customer_minutes DESC, feeder_id) AS position,
    feeder_id, outage_events, customer_minutes,
    customer_minutes / nullif(sum(customer_minutes) OVER company_year, 0) * 100 AS share_pct
FROM totals
WINDOW company_year AS (PARTITION BY company_name, year)
QUALIFY position <= 10
