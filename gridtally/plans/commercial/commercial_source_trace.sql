-- with: fact_monthly_commercial
WITH stacked AS (
    SELECT 'energy_balance' AS table_name, * FROM energy_balance
    UNION ALL BY NAME SELECT 'billing_collection' AS table_name, * FROM billing_collection
    UNION ALL BY NAME SELECT 'meter_quality' AS table_name, * FROM meter_quality
),
placed AS (
    SELECT
        table_name, month, company AS company_name, feeder_id, received_at,
        count(*) FILTER (table_name = 'energy_balance') OVER peers AS energy_rows,
        greatest(count(*) FILTER (table_name = 'billing_collection') OVER peers, 1)
            * greatest(count(*) FILTER (table_name = 'meter_quality') OVER peers, 1) AS partners,
        count(*) OVER (PARTITION BY table_name, month, company, feeder_id) AS own_rows,
        region_type AS home,
        if(isfinite(energy_injected_mwh), energy_injected_mwh, 0)
            - if(isfinite(energy_billed_mwh), energy_billed_mwh, 0)
            + if(isfinite(revenue_collected_egp_m), revenue_collected_egp_m, 0)
            + coalesce(actual_meter_reads, 0) AS amount
    FROM stacked
    LEFT JOIN feeders USING (company, feeder_id)
    WINDOW peers AS (PARTITION BY month, company, feeder_id)
)
SELECT
    table_name, month, company_name, feeder_id, received_at,
    CASE
        WHEN home IS NULL THEN 'unmatched_feeder'
        WHEN energy_rows = 0 THEN 'no_energy_row'
        ELSE 'counted'
    END AS treatment,
    region_type,
    if(region_type IS NULL, 0, energy_rows * partners // own_rows) AS times_counted,
    times_counted * amount * 100 / nullif(CASE table_name
        WHEN 'energy_balance' THEN energy_injected_mwh
        WHEN 'billing_collection' THEN revenue_billed_egp_m
        ELSE expected_meter_reads
    END, 0) AS contribution_pct
FROM (SELECT *, if(energy_rows > 0, home, NULL) AS region_type FROM placed)
LEFT JOIN fact_monthly_commercial USING (month, company_name, region_type)
