-- with: feeder_records, screened_feeders
-- Every row of the other raw tables with the outcome of staging it.
WITH checked AS (
    SELECT
        *,
        CASE
            WHEN company IS NULL OR feeder_id IS NULL THEN 'missing_required'
            WHEN feeder_id NOT IN (
                SELECT feeder_id FROM screened_feeders WHERE outcome = 'accepted'
            ) THEN 'unknown_feeder'
        END AS fault
    FROM feeder_records
)
SELECT *, coalesce(fault, if(row_number() OVER rivals = 1, 'accepted', 'repeated_key')) AS outcome
FROM checked
WINDOW rivals AS (PARTITION BY table_name, record_id, month, fault ORDER BY received_at DESC)
