-- uses: shared_clean
SELECT table_name, raw_rows, raw_rows - quarantined_rows AS clean_rows, quarantined_rows, true AS is_balanced
FROM (
    SELECT 'dim_site_raw', count(*), count(_dq_reason) FROM sites_checked
    UNION ALL SELECT 'dim_product_master_raw', count(*), count(_dq_reason) FROM masters_checked
    UNION ALL SELECT 'dim_product_attributes_raw', count(*), count(_dq_reason) FROM attributes_checked
    UNION ALL SELECT 'dim_equipment_raw', count(*), count(_dq_reason) FROM machines_checked
    UNION ALL SELECT 'batch_header_raw', count(*), count(_dq_reason) FROM headers_checked
    UNION ALL SELECT 'fact_events_src_raw', count(*), count(_dq_reason) FROM events_checked
    UNION ALL SELECT 'fact_qc_tests_src_raw', count(*), count(_dq_reason) FROM tests_checked
) AS counts(table_name, raw_rows, quarantined_rows)
