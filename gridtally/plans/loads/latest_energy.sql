-- The latest energy row of each feeder-month, with only its finite figures.
SELECT
    month, feeder_id, company AS company_name,
    CASE WHEN isfinite(COLUMNS('_mwh$')) THEN COLUMNS('_mwh$') END,
    received_at
FROM energy_balance
QUALIFY row_number() OVER (PARTITION BY month, feeder_id ORDER BY received_at DESC) = 1
