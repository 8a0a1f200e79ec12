-- with: screened_records
SELECT table_name, outcome, count(*) AS row_count FROM screened_records GROUP BY ALL
UNION ALL
SELECT 'feeders', outcome, count(*) FROM screened_feeders GROUP BY outcome
