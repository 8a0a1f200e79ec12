-- with: oms_reports_validated
SELECT
    *,
    dense_rank() OVER history AS versions,
    first_value(validation_flag) OVER history AS first_validation_flag
FROM oms_reports_validated
WINDOW history AS (PARTITION BY oms_report_id ORDER BY received_at)
QUALIFY row_number() OVER (PARTITION BY oms_report_id ORDER BY received_at DESC) = 1
