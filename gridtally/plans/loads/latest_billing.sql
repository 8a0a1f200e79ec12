-- The latest billing row of each feeder-month, with only its finite figures.
SELECT
    month, feeder_id,
    CASE WHEN isfinite(COLUMNS('_egp_m$')) THEN COLUMNS('_egp_m$') END,
    billing_records_count, billing_error_count, received_at
FROM billing_collection
QUALIFY row_number() OVER (PARTITION BY month, feeder_id ORDER BY received_at DESC) = 1
