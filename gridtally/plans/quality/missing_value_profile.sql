WITH cells AS (
    SELECT 'feeders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM feeders)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_master', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_master)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'scada_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM scada_events)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'oms_reports', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM oms_reports)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'energy_balance', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM energy_balance)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'billing_collection', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM billing_collection)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meter_quality', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM meter_quality)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    column_name IN (
        'company', 'feeder_id', 'month', 'customer_id', 'scada_event_id', 'oms_report_id',
        'region_type', 'voltage_level', 'connected_customers'
    ) AS required,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '' OR data_type = 'DOUBLE' AND text LIKE '%nan')
        AS blank_count,
    required AND null_count > 0 AS violated
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'feeders', 'customer_master', 'scada_events', 'oms_reports', 'energy_balance',
    'billing_collection', 'meter_quality'
)
GROUP BY table_name, column_name
