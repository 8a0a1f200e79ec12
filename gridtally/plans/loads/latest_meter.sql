-- The latest meter row of each feeder-month.
SELECT *
FROM meter_quality
QUALIFY row_number() OVER (PARTITION BY month, feeder_id ORDER BY received_at DESC) = 1
