-- with: finite_rates
WITH estimates AS (
    SELECT
        *,
        if(isfinite(energy_billed_mwh), energy_billed_mwh, NULL) * 1000 * tariff_egp_kwh / 1000000
            AS billed,
        if(collection_rate IS NULL, NULL, least(greatest(collection_rate, 0.65e0), 0.99e0))
            AS paid_share
    FROM energy_balance
    LEFT JOIN finite_rates USING (company)
)
SELECT
    month, company AS company_name, feeder_id, received_at,
    round_even(billed * 1000, 0) / 1000 AS revenue_billed_egp_m,
    round_even(billed * paid_share * 1000, 0) / 1000 AS revenue_collected_egp_m
FROM estimates
