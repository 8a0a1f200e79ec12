-- with: latest_energy, latest_billing, finite_rates, feeder_calendar
WITH complete AS (
    SELECT
        month, feeder_id,
        energy_injected_mwh AS injected, energy_billed_mwh AS sold,
        injected - sold - estimated_technical_loss_mwh AS unexplained,
        revenue_billed_egp_m AS billed, revenue_collected_egp_m AS collected
    FROM latest_energy
    JOIN latest_billing USING (month, feeder_id)
    WHERE unexplained + billed + collected IS NOT NULL
)
SELECT
    month, company_name, count(*) AS feeders_expected, count(injected) AS feeder_count,
    sum(unexplained * 1000 * tariff_egp_kwh) / 1000000 AS unbilled_egp_m,
    sum(billed - collected) AS uncollected_egp_m,
    (1 - sum(sold) / nullif(sum(injected), 0) * sum(collected) / nullif(sum(billed), 0)) * 100
        AS atc_loss_pct
FROM feeder_calendar
LEFT JOIN complete USING (month, feeder_id)
LEFT JOIN finite_rates ON company = company_name
GROUP BY ALL
