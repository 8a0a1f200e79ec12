-- with: company_benchmark
SELECT
    'scada_events_validated' AS output_name, count(*) AS row_count,
    count(*) FILTER (validation_flag = 'valid')::DOUBLE AS control_total
FROM scada_events_validated
UNION ALL
SELECT 'oms_reports_validated', count(*), count(*) FILTER (validation_flag = 'valid')
FROM oms_reports_validated
UNION ALL
SELECT 'fact_monthly_outages', count(*), coalesce(sum(customer_minutes_interrupted), 0)
FROM fact_monthly_outages
UNION ALL
SELECT 'fact_monthly_commercial', count(*), coalesce(sum(energy_injected_mwh), 0)
FROM fact_monthly_commercial
UNION ALL
SELECT 'kpi_monthly_company', count(*), coalesce(sum(data_quality_score_pct), 0)
FROM kpi_monthly_company
UNION ALL
SELECT 'company_benchmark', count(*), coalesce(sum(benchmark_score), 0)
FROM company_benchmark
