-- The periods for which each product's strength and container were valid.
product_history AS (
    WITH loads AS (
        SELECT product_id, strength, container, timezone('UTC', ingest_ts) AS valid_from
        FROM dim_product_attributes_raw
        WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_id, ingest_ts ORDER BY source_file, strength NULLS FIRST, container NULLS FIRST
        ) = 1
    ),
    changes AS (
        SELECT * FROM loads
        WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
        QUALIFY row_number() OVER history = 1
            OR strength IS DISTINCT FROM lag(strength) OVER history
            OR container IS DISTINCT FROM lag(container) OVER history
    )
    SELECT product_id, (row_number() OVER history)::INTEGER AS version_no, strength, container, valid_from,
        lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
    FROM changes
    WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
)
