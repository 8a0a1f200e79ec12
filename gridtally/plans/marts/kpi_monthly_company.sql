-- with: scored_months
SELECT * EXCLUDE (is_unsplit) FROM scored_months WHERE NOT is_unsplit
