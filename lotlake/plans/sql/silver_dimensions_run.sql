-- uses: shared_clean
SELECT 'dim_product_sl' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'dim_site_sl', count(*) FROM sites
UNION ALL SELECT 'dim_equipment_sl', count(*) FROM machines
UNION ALL SELECT 'dq_quarantine_dim_site', count(_dq_reason) FROM sites_checked
UNION ALL SELECT 'dq_quarantine_dim_equipment', count(_dq_reason) FROM machines_checked
UNION ALL SELECT 'dq_quarantine_dim_product_master', count(_dq_reason) FROM masters_checked
UNION ALL SELECT 'dq_quarantine_dim_product_attributes', count(_dq_reason) FROM attributes_checked
