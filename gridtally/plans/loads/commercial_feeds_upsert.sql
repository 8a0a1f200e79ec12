-- with: latest_energy, latest_billing, latest_meter
SELECT
    month, feeder_id,
    COLUMNS('_mwh$|_egp_m$'), COLUMNS('_reads$|_corrections$'), COLUMNS('^billing_'),
    e.received_at AS energy_received_at,
    b.received_at AS billing_received_at,
    m.received_at AS meter_received_at
FROM latest_energy AS e
FULL JOIN latest_billing AS b USING (month, feeder_id)
FULL JOIN latest_meter AS m USING (month, feeder_id)
