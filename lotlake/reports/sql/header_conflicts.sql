-- uses: shared_clean
WITH latest AS (
    SELECT * FROM batch_header_raw
    QUALIFY row_number() OVER (
        PARTITION BY batch_id
        ORDER BY ingest_ts DESC, source_file DESC, site_id DESC NULLS LAST, product_id DESC NULLS LAST
    ) = 1
)
SELECT h.batch_id, h.site_id AS first_site_id, h.product_id AS first_product_id,
    l.site_id AS latest_site_id, l.product_id AS latest_product_id,
    (SELECT count(*) FROM clean_events e WHERE e.batch_id = h.batch_id AND event_type = 'OOS') AS oos_count
FROM headers h JOIN latest l ON l.batch_id = h.batch_id
WHERE h.site_id IS DISTINCT FROM l.site_id OR h.product_id IS DISTINCT FROM l.product_id
