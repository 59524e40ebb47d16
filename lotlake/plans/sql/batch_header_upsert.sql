SELECT batch_id, site_id, product_id, parent_batch_id, mfg_date, batch_size,
    timezone('UTC', h.ingest_ts) AS ingest_ts, source_file,
    timezone('UTC', min(h.ingest_ts) OVER (PARTITION BY batch_id)) AS first_ingest_ts
FROM batch_header_raw h
WHERE batch_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch_id
    ORDER BY h.ingest_ts DESC, source_file DESC, site_id DESC NULLS LAST, product_id DESC NULLS LAST,
        parent_batch_id DESC NULLS LAST, mfg_date DESC NULLS LAST, batch_size DESC NULLS LAST
) = 1
