-- with: fact_monthly_outages
SELECT
    *,
    customer_minutes_interrupted / nullif(total_customers, 0) / 60 AS saidi_hours_per_customer,
    interrupted_customers / nullif(total_customers, 0) AS saifi_interruptions_per_customer,
    CASE WHEN saifi_interruptions_per_customer > 0
        THEN customer_minutes_interrupted / interrupted_customers
    END AS caidi_minutes_per_interruption
FROM fact_monthly_outages
