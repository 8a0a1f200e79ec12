-- with: counted_reports, scada_events_upsert
WITH causes AS (
    SELECT
        r.company_name,
        coalesce(nullif(lower(trim(split_part(e.cause, ':', 1), ' ')), ''), 'unattributed')
            AS label,
        count(*) AS reports,
        sum(r.customer_minutes) AS customer_minutes
    FROM counted_reports AS r
    LEFT JOIN scada_events_upsert AS e ON e.scada_event_id = r.linked_scada_event_id
    GROUP BY ALL
)
SELECT
    * RENAME (label AS cause),
    row_number() OVER largest_first AS position,
    sum(customer_minutes) OVER largest_first
        / nullif(sum(customer_minutes) OVER (PARTITION BY company_name), 0) * 100 AS cumulative_pct
FROM causes
WINDOW largest_first AS (PARTITION BY company_name ORDER BY customer_minutes DESC, label)
