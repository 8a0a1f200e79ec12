-- with: feeder_records, company_dimension, company_benchmark
WITH checked (table_name, row_key, mandatory, out_of_domain, feeder_id) AS (
    SELECT table_name, [record_id, month], [company, feeder_id], false, feeder_id
    FROM feeder_records
    UNION ALL
    SELECT table_name || '_validated', [record_id], [company, feeder_id], false, feeder_id
    FROM feeder_records
    WHERE table_name IN ('scada_events', 'oms_reports')
    UNION ALL
    SELECT 'feeders', [feeder_id], [company], connected_customers < 0, NULL FROM feeders
    UNION ALL
    SELECT
        'company_dimension', [company_name], [company_name],
        region_type NOT IN ('Urban', 'Mixed', 'Rural'), NULL
    FROM company_dimension
    UNION ALL
    SELECT 'fact_monthly_outages', [month, company_name], [month, company_name], false, NULL
    FROM fact_monthly_outages
    UNION ALL
    SELECT 'fact_monthly_commercial', [month, company_name], [month, company_name], false, NULL
    FROM fact_monthly_commercial
    UNION ALL
    SELECT 'kpi_monthly_company', [month, company_name], [month, company_name], false, NULL
    FROM kpi_monthly_company
    UNION ALL
    SELECT 'company_benchmark', [company_name], [company_name], false, NULL FROM company_benchmark
),
mart_tables AS (
    SELECT unnest([
        'company_dimension', 'feeders', 'customer_master', 'scada_events', 'oms_reports',
        'energy_balance', 'billing_collection', 'meter_quality', 'scada_events_validated',
        'oms_reports_validated', 'fact_monthly_outages', 'fact_monthly_commercial',
        'kpi_monthly_company', 'company_benchmark'
    ]) AS table_name
),
counts AS (
    SELECT
        table_name,
        count(row_key) AS row_count,
        count(row_key) - count(DISTINCT row_key) AS repeated_keys,
        count(*) FILTER (list_count(mandatory) < len(mandatory)) AS null_rows,
        count(*) FILTER (out_of_domain) AS domain_rows,
        count(feeder_id) FILTER (feeder_id NOT IN (SELECT feeder_id FROM feeders)) AS orphan_rows
    FROM mart_tables
    LEFT JOIN checked USING (table_name)
    GROUP BY table_name
)
SELECT *, sum(repeated_keys + null_rows + domain_rows + orphan_rows) OVER () = 0 AS published
FROM counts
