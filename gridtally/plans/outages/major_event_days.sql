-- with: counted_reports, company_sizes
WITH days AS MATERIALIZED (
    SELECT company_name, outage_date, sum(customer_minutes) / max(customers) / 60 AS daily_saidi
    FROM counted_reports
    JOIN company_sizes USING (company_name)
    WHERE customers > 0
    GROUP BY ALL
    HAVING daily_saidi > 0
),
limits AS (
    SELECT company_name, exp(avg(ln(daily_saidi)) + 2.5 * stddev_samp(ln(daily_saidi))) AS threshold
    FROM days
    GROUP BY company_name
    HAVING count(DISTINCT daily_saidi) > 1
)
SELECT *, coalesce(daily_saidi > threshold, false) AS is_major
FROM days
LEFT JOIN limits USING (company_name)
