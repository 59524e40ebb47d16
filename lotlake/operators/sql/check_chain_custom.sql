WITH screened AS (
    SELECT *, CASE
        WHEN batch_id IS NULL OR mfg_date IS NULL THEN 'not_null'
        WHEN mfg_date > DATE '2025-01-01' THEN 'future'
        WHEN site_id IS NOT NULL AND NOT EXISTS (FROM dim_site_raw s WHERE s.site_id = h.site_id)
            THEN 'site_missing'
        WHEN product_id IS NOT NULL AND NOT EXISTS (FROM dim_product_master_raw p WHERE p.product_id = h.product_id)
            THEN 'product_missing'
    END AS fault
    FROM batch_header_raw h
)
SELECT batch_id, site_id, product_id, parent_batch_id, mfg_date, batch_size,
    timezone('UTC', ingest_ts) AS ingest_ts, source_file,
    coalesce(fault, if(row_number() OVER arrival = 1, 'good', 'duplicate')) AS dq_status
FROM screened
WINDOW arrival AS (
    PARTITION BY batch_id, fault
    ORDER BY ingest_ts, source_file, site_id NULLS FIRST, product_id NULLS FIRST,
        parent_batch_id NULLS FIRST, mfg_date NULLS FIRST, batch_size NULLS FIRST
)
