SELECT DISTINCT * EXCLUDE (received_at) RENAME (company AS company_name) FROM oms_reports
