-- Every feeder with the outcome of staging it.
WITH checked AS (
    SELECT *, region_type IN ('Urban', 'Mixed', 'Rural') AND connected_customers >= 0 AS in_domain
    FROM feeders
),
homes AS (
    SELECT company, region_type AS home
    FROM checked
    WHERE in_domain
    GROUP BY company, region_type
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, region_type) = 1
)
SELECT
    checked.*,
    CASE
        WHEN NOT in_domain THEN 'bad_domain'
        WHEN region_type <> home THEN 'region_conflict'
        ELSE 'accepted'
    END AS outcome
FROM checked
LEFT JOIN homes USING (company)
