-- with: finite_rates
WITH estimates AS (
    SELECT
        e.*,
        if(isfinite(energy_billed_mwh), energy_billed_mwh, NULL)
            / (1 - if(loss_rate > 0.33e0, 0.33e0, loss_rate)) AS injected,
        if(isfinite(technical_loss_factor), technical_loss_factor, NULL) AS factor
    FROM energy_balance AS e
    LEFT JOIN finite_rates USING (company)
    LEFT JOIN feeders USING (feeder_id)
)
SELECT
    month, company AS company_name, feeder_id, received_at,
    round_even(injected * 100, 0) / 100 AS energy_injected_mwh,
    round_even(injected * factor * 100, 0) / 100 AS estimated_technical_loss_mwh
FROM estimates
