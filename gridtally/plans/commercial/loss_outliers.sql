-- with: feeder_month_losses
WITH RECURSIVE clipping AS (
    SELECT
        feeder_id, month, company AS company_name, non_technical_pct AS loss,
        0::BIGINT AS pass, NULL::VARCHAR AS direction
    FROM feeder_month_losses
    JOIN feeders USING (feeder_id)
    WHERE non_technical_pct IS NOT NULL
    UNION ALL
    SELECT
        feeder_id, month, company_name, loss, pass + 1,
        CASE
            WHEN min(loss) OVER company = max(loss) OVER company THEN NULL
            WHEN loss - avg(loss) OVER company > (3 + 1e-12) * stddev_pop(loss) OVER company
                THEN 'high'
            WHEN avg(loss) OVER company - loss > (3 + 1e-12) * stddev_pop(loss) OVER company
                THEN 'low'
        END
    FROM (
        FROM clipping
        QUALIFY direction IS NULL
            AND (pass = 0 OR count(direction) OVER (PARTITION BY company_name) > 0)
    )
    WINDOW company AS (PARTITION BY company_name)
)
SELECT * RENAME (loss AS non_technical_loss_pct, pass AS removed_in_round)
FROM clipping
WHERE direction IS NOT NULL
