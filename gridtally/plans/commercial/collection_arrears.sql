-- with: latest_billing
WITH bills AS (
    SELECT
        feeder_id, month,
        coalesce(revenue_billed_egp_m, 0) AS billed, coalesce(revenue_collected_egp_m, 0) AS paid
    FROM latest_billing
    WHERE regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])') AND month >= '0001'
)
SELECT
    feeder_id, month,
    round(sum(billed - paid) OVER so_far, 6) AS balance_egp_m,
    round(
        greatest(least(sum(billed) OVER so_far - sum(paid) OVER feeder, billed), 0),
        6
    ) AS still_open_egp_m
FROM bills
WINDOW feeder AS (PARTITION BY feeder_id), so_far AS (feeder ORDER BY month)
