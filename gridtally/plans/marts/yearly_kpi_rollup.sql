-- with: fact_monthly_outages, fact_monthly_commercial
WITH totals AS (
    SELECT
        left(month, 4) AS year, region_type, company_name,
        coalesce(sum(customer_minutes_interrupted), 0) AS minutes,
        coalesce(sum(interrupted_customers), 0) AS interrupted,
        sum(energy_injected_mwh) AS injected, sum(energy_billed_mwh) AS sold,
        sum(revenue_billed_egp_m) AS billed, sum(revenue_collected_egp_m) AS collected
    FROM (FROM fact_monthly_outages UNION ALL BY NAME FROM fact_monthly_commercial)
    GROUP BY year, ROLLUP (region_type, company_name)
),
sizes AS (
    SELECT region_type, company, nullif(sum(connected_customers), 0) AS customers
    FROM feeders
    GROUP BY ROLLUP (region_type, company)
),
years AS (
    SELECT
        year,
        CASE
            WHEN t.region_type IS NULL THEN 'all'
            WHEN company_name IS NULL THEN 'region'
            ELSE 'company'
        END AS level,
        t.region_type, company_name,
        minutes / customers / 60 AS saidi_hours_per_customer,
        interrupted / customers AS saifi_interruptions_per_customer,
        (injected - sold) / nullif(injected, 0) * 100 AS total_loss_pct,
        collected / nullif(billed, 0) * 100 AS collection_efficiency_pct
    FROM totals AS t
    JOIN sizes AS s
        ON s.region_type IS NOT DISTINCT FROM t.region_type
        AND s.company IS NOT DISTINCT FROM t.company_name
)
SELECT
    now.*,
    now.saidi_hours_per_customer - earlier.saidi_hours_per_customer AS saidi_change,
    now.total_loss_pct - earlier.total_loss_pct AS loss_change
FROM years AS now
LEFT JOIN years AS earlier
    ON earlier.region_type IS NOT DISTINCT FROM now.region_type
    AND earlier.company_name IS NOT DISTINCT FROM now.company_name
    AND regexp_full_match(now.year, '\d{4}')
    AND earlier.year = printf('%04d', try_cast(now.year AS INTEGER) - 1)
