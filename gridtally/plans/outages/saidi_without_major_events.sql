-- with: major_event_days
SELECT
    company_name, year(outage_date) AS year,
    count(*) FILTER (is_major) AS major_event_days,
    sum(daily_saidi) AS saidi_all_days,
    coalesce(sum(daily_saidi) FILTER (NOT is_major), 0) AS saidi_ordinary_days
FROM major_event_days
GROUP BY ALL
