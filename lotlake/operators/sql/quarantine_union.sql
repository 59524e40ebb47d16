SELECT table_name, batch_id, site_id, product_id, parent_batch_id, mfg_date, batch_size,
    equipment_id, equipment_type, event_type, event_time, event_value, qty, amount, event_note,
    test_name, test_time, test_value, result_value, upper_limit, lower_limit,
    ingest_file_date, source_system, _rescued_data, timezone('UTC', ingest_ts) AS ingest_ts, source_file
FROM (
    SELECT 'dim_equipment_raw' AS table_name, * FROM dim_equipment_raw WHERE equipment_id IS NULL
    UNION ALL BY NAME
    SELECT 'batch_header_raw' AS table_name, * FROM batch_header_raw WHERE batch_id IS NULL
    UNION ALL BY NAME
    SELECT 'fact_events_src_raw' AS table_name, * FROM fact_events_src_raw
    WHERE batch_id IS NULL OR event_type IS NULL OR event_time IS NULL
    UNION ALL BY NAME
    SELECT 'fact_qc_tests_src_raw' AS table_name, * FROM fact_qc_tests_src_raw
    WHERE batch_id IS NULL OR test_name IS NULL OR test_time IS NULL
)
