-- Each text in the feeds that is a date or a time, with its value.
SELECT text, try_cast(trim(text, ' ') AS TIMESTAMP) AS value
FROM (
    SELECT event_start AS text FROM scada_events
    UNION SELECT event_end FROM scada_events
    UNION SELECT outage_date FROM oms_reports
)
WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
    AND NOT starts_with(trim(text, ' '), '0000')
