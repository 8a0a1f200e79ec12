-- with: fact_monthly_outages, fact_monthly_commercial, source_validity_monthly, customer_base
-- The rows of both forms of the monthly mart; is_unsplit tells them apart.
WITH facts AS (
    SELECT false AS is_unsplit, *
    FROM fact_monthly_outages
    FULL JOIN fact_monthly_commercial USING (month, company_name, region_type, total_customers)
    UNION ALL BY NAME
    SELECT true AS is_unsplit, *
    FROM (SELECT * EXCLUDE (total_customers, feeder_count) FROM fact_monthly_outages)
    FULL JOIN (SELECT * EXCLUDE (total_customers) FROM fact_monthly_commercial)
        USING (month, company_name, region_type)
    JOIN customer_base USING (company_name, region_type)
)
SELECT
    facts.*,
    customer_minutes_interrupted / nullif(total_customers, 0) / 60 AS saidi_hours_per_customer,
    interrupted_customers / nullif(total_customers, 0) AS saifi_interruptions_per_customer,
    CASE WHEN saifi_interruptions_per_customer > 0
        THEN saidi_hours_per_customer / saifi_interruptions_per_customer * 60
    END AS caidi_minutes_per_interruption,
    (energy_injected_mwh - energy_billed_mwh) / nullif(energy_injected_mwh, 0) * 100
        AS total_loss_pct,
    estimated_technical_loss_mwh / nullif(energy_injected_mwh, 0) * 100 AS technical_loss_pct,
    total_loss_pct - technical_loss_pct AS non_technical_loss_pct,
    revenue_collected_egp_m / nullif(revenue_billed_egp_m, 0) * 100 AS collection_efficiency_pct,
    actual_meter_reads / nullif(expected_meter_reads, 0) * 100 AS meter_read_completeness_pct,
    billing_error_count / nullif(billing_records_count, 0) * 100 AS billing_error_rate_pct,
    scada_validity_pct,
    oms_validity_pct,
    coalesce(0.30e0 * scada_validity_pct, 0)
        + coalesce(0.30e0 * oms_validity_pct, 0)
        + coalesce(0.25e0 * meter_read_completeness_pct, 0)
        + if(billing_error_rate_pct < 100, 0.15e0 * (100 - billing_error_rate_pct), 0)
        AS data_quality_score_pct,
    CASE
        WHEN data_quality_score_pct < 92 THEN 'Data quality risk'
        WHEN saidi_hours_per_customer > 1.2e0 THEN 'Reliability concern'
        WHEN total_loss_pct > 18 THEN 'High losses'
        ELSE 'OK'
    END AS management_flag
FROM facts
LEFT JOIN source_validity_monthly USING (month, company_name)
