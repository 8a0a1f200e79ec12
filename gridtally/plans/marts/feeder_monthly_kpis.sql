-- with: feeder_calendar, oms_reports_upsert, commercial_feeds_upsert
WITH outages AS (
    SELECT
        feeder_id, month, count(*) AS reports, sum(customers_interrupted) AS interrupted,
        sum(customers_interrupted * reported_duration_min) AS minutes
    FROM oms_reports_upsert
    WHERE validation_flag = 'valid'
    GROUP BY ALL
)
SELECT
    feeder_id, month, company_name, region_type,
    coalesce(reports, 0) AS outage_events,
    CASE WHEN connected_customers > 0 THEN coalesce(minutes, 0) / connected_customers / 60 END
        AS saidi_hours_per_customer,
    CASE WHEN connected_customers > 0 THEN coalesce(interrupted, 0) / connected_customers END
        AS saifi_interruptions_per_customer,
    CASE WHEN saifi_interruptions_per_customer > 0
        THEN saidi_hours_per_customer / saifi_interruptions_per_customer * 60
    END AS caidi_minutes_per_interruption,
    (energy_injected_mwh - energy_billed_mwh) / nullif(energy_injected_mwh, 0) * 100
        AS total_loss_pct,
    estimated_technical_loss_mwh / nullif(energy_injected_mwh, 0) * 100 AS technical_loss_pct,
    total_loss_pct - technical_loss_pct AS non_technical_loss_pct,
    revenue_collected_egp_m / nullif(revenue_billed_egp_m, 0) * 100 AS collection_efficiency_pct,
    actual_meter_reads / nullif(expected_meter_reads, 0) * 100 AS meter_read_completeness_pct
FROM feeder_calendar
LEFT JOIN outages USING (feeder_id, month)
LEFT JOIN commercial_feeds_upsert USING (feeder_id, month)
