-- Each text in the feeds that is a finite number, with its value and, if it is whole, its count.
SELECT
    text,
    try_cast(trim(text, ' ') AS DOUBLE) AS value,
    CASE WHEN value = floor(value) THEN try_cast(trim(text, ' ') AS BIGINT) END AS whole
FROM (
    SELECT duration_min AS text FROM scada_events
    UNION SELECT customers_interrupted FROM oms_reports
    UNION SELECT reported_duration_min FROM oms_reports
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(value)
