-- Every feeder in every month of the reporting period.
SELECT *, strftime(first_moment, '%Y-%m') AS month
FROM (
    SELECT
        * RENAME (company AS company_name),
        unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH))
            AS first_moment
    FROM feeders
)
