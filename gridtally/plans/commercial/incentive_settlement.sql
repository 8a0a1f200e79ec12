-- with: fact_monthly_outages, fact_monthly_commercial, company_sizes
WITH figures AS (
    SELECT
        company_name, left(month, 4) AS year,
        coalesce(sum(customer_minutes_interrupted), 0) AS lost_minutes,
        coalesce(sum(energy_injected_mwh), 0) AS injected, sum(energy_billed_mwh) AS sold
    FROM (FROM fact_monthly_outages UNION ALL BY NAME FROM fact_monthly_commercial)
    GROUP BY ALL
),
terms AS (
    SELECT
        company AS company_name, year,
        CASE WHEN isfinite(COLUMNS('^(saidi|loss)_')) THEN COLUMNS('^(saidi|loss)_') END
    FROM regulatory_targets
    QUALIFY row_number() OVER (PARTITION BY company, year ORDER BY received_at DESC) = 1
)
SELECT
    company_name, year,
    CASE WHEN customers > 0 THEN lost_minutes / customers / 60 END AS saidi_hours_per_customer,
    saidi_target_hours,
    CASE WHEN injected > 0 THEN (injected - sold) / injected * 100 END AS total_loss_pct,
    loss_target_pct,
    (saidi_target_hours - saidi_hours_per_customer) * customers * saidi_rate_egp_customer_hour / 1e6
        AS saidi_incentive_egp_m,
    (loss_target_pct - total_loss_pct) / 100 * injected * loss_rate_egp_mwh / 1e6
        AS loss_incentive_egp_m,
    saidi_incentive_egp_m + loss_incentive_egp_m AS settlement_egp_m,
    coalesce(['penalty', 'neutral', 'reward'][sign(settlement_egp_m)::INT + 2], 'unsettled')
        AS outcome
FROM figures
FULL JOIN terms USING (company_name, year)
LEFT JOIN company_sizes USING (company_name)
