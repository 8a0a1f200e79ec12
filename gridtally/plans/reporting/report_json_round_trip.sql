-- with: monthly_kpi_view
SELECT *, 13::BIGINT AS field_count FROM monthly_kpi_view
