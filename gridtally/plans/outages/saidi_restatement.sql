-- with: counted_reports, company_sizes
WITH versions AS (
    SELECT DISTINCT
        oms_report_id, received_at, month, company_name, customer_minutes,
        last_day(outage_date) + INTERVAL 6 DAY AS closed_at
    FROM counted_reports
),
standing AS (
    SELECT
        *,
        received_at < closed_at AND NOT EXISTS (
            FROM oms_reports AS later
            WHERE later.oms_report_id = v.oms_report_id
                AND later.received_at > v.received_at
                AND later.received_at < v.closed_at
        ) AS at_close,
        NOT EXISTS (
            FROM oms_reports AS later
            WHERE later.oms_report_id = v.oms_report_id AND later.received_at > v.received_at
        ) AS is_final
    FROM versions AS v
)
SELECT
    month, company_name,
    count(*) FILTER (at_close) AS reports_at_close,
    count(*) FILTER (is_final) AS reports_final,
    sum(if(at_close, customer_minutes, 0)) / max(customers) FILTER (customers > 0) / 60
        AS saidi_at_close,
    sum(if(is_final, customer_minutes, 0)) / max(customers) FILTER (customers > 0) / 60
        AS saidi_final
FROM standing
JOIN company_sizes USING (company_name)
WHERE at_close OR is_final
GROUP BY ALL
