-- The lineage columns of all raw tables in one.
raw_rows AS (
    SELECT 'dim_product_master_raw' AS table_name, _rescued_data, ingest_ts, source_file FROM dim_product_master_raw
    UNION ALL SELECT 'dim_product_attributes_raw', _rescued_data, ingest_ts, source_file FROM dim_product_attributes_raw
    UNION ALL SELECT 'dim_site_raw', _rescued_data, ingest_ts, source_file FROM dim_site_raw
    UNION ALL SELECT 'dim_equipment_raw', _rescued_data, ingest_ts, source_file FROM dim_equipment_raw
    UNION ALL SELECT 'batch_header_raw', _rescued_data, ingest_ts, source_file FROM batch_header_raw
    UNION ALL SELECT 'fact_events_src_raw', _rescued_data, ingest_ts, source_file FROM fact_events_src_raw
    UNION ALL SELECT 'fact_qc_tests_src_raw', _rescued_data, ingest_ts, source_file FROM fact_qc_tests_src_raw
),
raw_tables AS (
    SELECT unnest([
        'dim_product_master_raw', 'dim_product_attributes_raw', 'dim_site_raw', 'dim_equipment_raw',
        'batch_header_raw', 'fact_events_src_raw', 'fact_qc_tests_src_raw'
    ]) AS table_name
)
