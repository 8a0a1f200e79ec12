-- with: counted_reports
WITH lost AS (SELECT feeder_id, sum(customer_minutes) AS minutes FROM counted_reports GROUP BY ALL),
weighted AS (
    SELECT
        f.company AS company_name,
        coalesce(nullif(lower(trim(COLUMNS('^(customer|meter)_type$'), ' ')), ''), 'unknown'),
        connected_customers / count(*) OVER (PARTITION BY feeder_id) AS weight,
        coalesce(minutes, 0) / connected_customers / 60 AS hours
    FROM customer_master
    JOIN feeders AS f USING (feeder_id)
    LEFT JOIN lost USING (feeder_id)
    WHERE active = 1 AND connected_customers > 0
)
SELECT
    company_name, customer_type, meter_type,
    count(*) AS listed_customers,
    sum(weight) AS estimated_customers,
    sum(weight * hours) / sum(weight) AS saidi_hours_per_customer
FROM weighted
GROUP BY ALL
