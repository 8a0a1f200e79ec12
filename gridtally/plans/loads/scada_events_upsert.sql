-- with: scada_events_validated
SELECT
    *,
    min(received_at) OVER (PARTITION BY scada_event_id) AS first_received_at,
    count(*) OVER (PARTITION BY scada_event_id) AS deliveries
FROM scada_events_validated
QUALIFY row_number() OVER (PARTITION BY scada_event_id ORDER BY received_at DESC) = 1
