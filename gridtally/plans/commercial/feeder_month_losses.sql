-- with: latest_energy
-- The losses of each current feeder-month with some supply; first_day is null for a false month.
SELECT
    feeder_id, month,
    CASE WHEN regexp_full_match(month, '\d{4}-\d\d') AND month >= '0001'
        THEN try_cast(month || '-01' AS DATE)
    END AS first_day,
    energy_injected_mwh - energy_billed_mwh AS lost,
    lost / energy_injected_mwh * 100 AS total_pct,
    (lost - estimated_technical_loss_mwh) / energy_injected_mwh * 100 AS non_technical_pct
FROM latest_energy
WHERE energy_injected_mwh > 0
