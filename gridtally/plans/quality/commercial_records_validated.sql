-- with: commercial_feeds_upsert
WITH listed AS (
    SELECT
        *,
        [energy_injected_mwh, energy_billed_mwh, estimated_technical_loss_mwh] AS energy,
        [revenue_billed_egp_m, revenue_collected_egp_m, billing_records_count, billing_error_count]
            AS billing,
        [expected_meter_reads, actual_meter_reads, estimated_reads, manual_corrections] AS meter
    FROM commercial_feeds_upsert
)
SELECT
    month, feeder_id,
    CASE
        WHEN energy_received_at IS NULL THEN 'missing_record'
        WHEN list_count(energy) < len(energy) THEN 'missing_value'
        WHEN list_min(energy) < 0 THEN 'negative_value'
        WHEN energy_injected_mwh = 0 THEN 'zero_injection'
        WHEN energy_billed_mwh > energy_injected_mwh THEN 'billed_above_injected'
        WHEN estimated_technical_loss_mwh - (energy_injected_mwh - energy_billed_mwh) > 0.005e0
            THEN 'technical_above_total'
        ELSE 'valid'
    END AS energy_flag,
    CASE
        WHEN billing_received_at IS NULL THEN 'missing_record'
        WHEN list_count(billing) < len(billing) THEN 'missing_value'
        WHEN list_min(billing) < 0 THEN 'negative_value'
        WHEN billing_error_count > billing_records_count THEN 'errors_above_records'
        WHEN revenue_collected_egp_m > revenue_billed_egp_m THEN 'collected_above_billed'
        ELSE 'valid'
    END AS billing_flag,
    CASE
        WHEN meter_received_at IS NULL THEN 'missing_record'
        WHEN list_count(meter) < len(meter) THEN 'missing_value'
        WHEN list_min(meter) < 0 THEN 'negative_value'
        WHEN actual_meter_reads > expected_meter_reads THEN 'reads_above_expected'
        ELSE 'valid'
    END AS meter_flag
FROM listed
