-- with: feeder_month_losses
WITH series AS (
    SELECT feeder_id, month, non_technical_pct AS loss
    FROM feeder_month_losses
    WHERE first_day IS NOT NULL AND non_technical_pct IS NOT NULL
),
cuts AS (
    SELECT
        feeder_id, cut.month AS change_month,
        count(*) FILTER (point.month < cut.month) AS months_before,
        count(*) FILTER (point.month >= cut.month) AS months_after,
        avg(point.loss) FILTER (point.month < cut.month) AS loss_before_pct,
        avg(point.loss) FILTER (point.month >= cut.month) AS loss_after_pct,
        (loss_after_pct - loss_before_pct)
            * sqrt(months_before * months_after / (months_before + months_after)) AS score
    FROM series AS cut
    JOIN series AS point USING (feeder_id)
    GROUP BY feeder_id, cut.month
    HAVING months_before >= 3 AND months_after >= 3
),
best AS (FROM cuts QUALIFY score >= max(score) OVER (PARTITION BY feeder_id) - 1e-9)
SELECT * EXCLUDE (score)
FROM best
QUALIFY row_number() OVER (PARTITION BY feeder_id ORDER BY change_month) = 1
    AND loss_after_pct - loss_before_pct > 5
