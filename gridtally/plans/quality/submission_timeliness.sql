-- with: feeder_records, feeder_calendar
WITH deliveries AS (
    SELECT
        split_part(table_name, '_', 1) AS feed, feeder_id, month,
        min(received_at) AS earliest, max(received_at) AS newest
    FROM feeder_records
    GROUP BY ALL
),
due AS (
    SELECT
        unnest(['energy', 'billing', 'meter']) AS feed, company_name, feeder_id, month,
        last_day(first_moment::DATE) AS month_end
    FROM feeder_calendar
)
SELECT
    feed, company_name, month,
    count(*) AS feeders_expected,
    count(earliest) AS feeders_delivered,
    count(*) FILTER (earliest < month_end + 6) AS feeders_on_time,
    count(*) FILTER (newest > earliest AND newest >= month_end + 6) AS feeders_resubmitted,
    CASE WHEN count(earliest) = count(*) THEN max(date_diff('day', month_end, earliest::DATE)) END
        AS days_to_complete
FROM due
LEFT JOIN deliveries USING (feed, feeder_id, month)
GROUP BY feed, company_name, month
