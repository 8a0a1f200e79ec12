-- with: feeder_month_losses
WITH high AS (
    SELECT
        *,
        first_day - to_months(row_number() OVER (PARTITION BY feeder_id ORDER BY month)::INTEGER)
            AS streak
    FROM feeder_month_losses
    WHERE first_day IS NOT NULL AND total_pct > 18
)
SELECT
    feeder_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
    max(total_pct) AS peak_loss_pct, sum(lost) AS lost_energy_mwh
FROM high
GROUP BY feeder_id, streak
HAVING count(*) >= 3
