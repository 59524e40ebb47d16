-- uses: shared_clean
-- uses: shared_raw
WITH outcomes AS (
    SELECT 'dim_product_master_raw' AS name, _dq_reason FROM masters_checked
    UNION ALL SELECT 'dim_product_attributes_raw', _dq_reason FROM attributes_checked
    UNION ALL SELECT 'dim_site_raw', _dq_reason FROM sites_checked
    UNION ALL SELECT 'dim_equipment_raw', _dq_reason FROM machines_checked
    UNION ALL SELECT 'batch_header_raw', _dq_reason FROM headers_checked
    UNION ALL SELECT 'fact_events_src_raw', _dq_reason FROM events_checked
    UNION ALL SELECT 'fact_qc_tests_src_raw', _dq_reason FROM tests_checked
)
SELECT table_name, count(name) AS rows_in,
    count(*) FILTER (_dq_reason = 'not_null') AS not_null_rows,
    count(*) FILTER (_dq_reason = 'duplicate') AS duplicate_rows,
    count(*) FILTER (_dq_reason = 'future') AS future_rows,
    count(*) FILTER (_dq_reason = 'fk_missing') AS fk_missing_rows,
    count(name) - count(_dq_reason) AS good_rows,
    good_rows / nullif(rows_in, 0) AS good_share
FROM raw_tables LEFT JOIN outcomes ON name = table_name
GROUP BY table_name
