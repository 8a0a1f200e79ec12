-- with: scada_events_validated
SELECT
    scada_event_id, received_at, company_name, feeder_id, duration_min,
    elapsed / 60 AS elapsed_min,
    if(elapsed < 0, 'end_before_start', 'duration_mismatch') AS issue
FROM (SELECT *, date_diff('second', event_start, event_end) AS elapsed FROM scada_events_validated)
WHERE validation_flag = 'valid' AND (elapsed < 0 OR abs(elapsed - duration_min * 60) > 60)
