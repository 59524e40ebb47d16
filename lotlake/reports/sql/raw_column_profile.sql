-- uses: shared_raw
-- Each value is wrapped in a list, because UNPIVOT would drop nulls.
WITH cells AS (
    SELECT 'dim_product_master_raw' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM dim_product_master_raw) ON COLUMNS(*))
    UNION ALL SELECT 'dim_product_attributes_raw', *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM dim_product_attributes_raw) ON COLUMNS(*))
    UNION ALL SELECT 'dim_site_raw', *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM dim_site_raw) ON COLUMNS(*))
    UNION ALL SELECT 'dim_equipment_raw', *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM dim_equipment_raw) ON COLUMNS(*))
    UNION ALL SELECT 'batch_header_raw', *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM batch_header_raw) ON COLUMNS(*))
    UNION ALL SELECT 'fact_events_src_raw', *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM fact_events_src_raw) ON COLUMNS(*))
    UNION ALL SELECT 'fact_qc_tests_src_raw', *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM fact_qc_tests_src_raw) ON COLUMNS(*))
)
SELECT table_name, column_name, count(value) AS row_count, count(value) - count(value[1]) AS null_count,
    count(DISTINCT value[1]) AS distinct_count,
    if(data_type = 'VARCHAR', count(*) FILTER (trim(value[1], ' ') = ''), NULL) AS blank_count,
    if(data_type = 'VARCHAR', max(length(value[1])), NULL)::INTEGER AS max_length
FROM information_schema.columns
JOIN raw_tables USING (table_name)
LEFT JOIN (SELECT table_name, name AS column_name, value FROM cells) USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
