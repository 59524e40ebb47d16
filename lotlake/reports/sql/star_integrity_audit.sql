-- uses: shared_clean
WITH lookups AS (
    SELECT 'dim_product' AS name, product_id AS key,
        (SELECT count(*) FROM products d WHERE d.product_id = f.product_id) AS matches
    FROM event_fact f
    UNION ALL
    SELECT 'dim_site', site_id::VARCHAR, (SELECT count(*) FROM sites d WHERE d.site_id = f.site_id::VARCHAR)
    FROM event_fact f
    UNION ALL
    SELECT 'dim_equipment', equipment_id::VARCHAR,
        (SELECT count(*) FROM machines d WHERE d.equipment_id = f.equipment_id::VARCHAR)
    FROM event_fact f
)
SELECT dimension_name, count(name) AS fact_rows, count(name) - count(key) AS null_key_rows,
    count(key) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches = 1) AS single_match_rows,
    count(*) FILTER (matches > 1) AS multi_match_rows,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM (SELECT unnest(['dim_product', 'dim_site', 'dim_equipment']) AS dimension_name)
LEFT JOIN lookups ON name = dimension_name
GROUP BY dimension_name
