-- uses: shared_clean
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'dim_site', count(*) FROM sites
UNION ALL SELECT 'dim_equipment', count(*) FROM machines
UNION ALL SELECT 'fact_batch_quality_events', count(*) FROM event_fact
UNION ALL SELECT 'fact_batch_qc_tests', count(*) FROM test_fact
UNION ALL SELECT 'kpi_daily_oos', count(*) FROM daily_oos
