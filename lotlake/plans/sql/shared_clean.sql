-- The clean layer at the end of 2024. A *_checked step holds every typed row with its first failed check.
time_texts AS (
    SELECT event_time AS text FROM fact_events_src_raw
    UNION SELECT test_time FROM fact_qc_tests_src_raw
),
times AS (
    SELECT text, CASE
        WHEN regexp_full_match(trim(text, ' '), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN try_cast(trim(text, ' ') AS TIMESTAMP)
        WHEN regexp_full_match(trim(text, ' '), '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', try_cast(trim(text, ' ') AS TIMESTAMPTZ))
    END AS value
    FROM time_texts
),
number_texts AS (
    SELECT event_value AS text FROM fact_events_src_raw
    UNION SELECT unnest([result_value, upper_limit, lower_limit]) FROM fact_qc_tests_src_raw
),
numbers AS (
    SELECT text, try_cast(text AS DOUBLE) AS value
    FROM number_texts
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(value)
),
sites_checked AS (
    SELECT * REPLACE (site_id::VARCHAR AS site_id, timezone('UTC', ingest_ts) AS ingest_ts),
        CASE WHEN site_id IS NULL THEN 'not_null' END AS _dq_reason
    FROM dim_site_raw
),
sites AS (SELECT * EXCLUDE (_dq_reason) FROM sites_checked WHERE _dq_reason IS NULL),
machines_typed AS (
    SELECT * REPLACE (
        equipment_id::VARCHAR AS equipment_id, site_id::VARCHAR AS site_id, timezone('UTC', ingest_ts) AS ingest_ts
    )
    FROM dim_equipment_raw
),
machines_checked AS (
    SELECT *, CASE
        WHEN equipment_id IS NULL THEN 'not_null'
        WHEN row_number() OVER (
            PARTITION BY equipment_id
            ORDER BY ingest_ts, source_file, site_id NULLS FIRST, equipment_type NULLS FIRST,
                ingest_file_date NULLS FIRST, source_system NULLS FIRST, _rescued_data NULLS FIRST
        ) > 1 THEN 'duplicate'
        WHEN site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites) THEN 'fk_missing'
    END AS _dq_reason
    FROM machines_typed
),
machines AS (SELECT * EXCLUDE (_dq_reason) FROM machines_checked WHERE _dq_reason IS NULL),
masters_checked AS (
    SELECT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts), CASE
        WHEN product_id IS NULL THEN 'not_null'
        WHEN row_number() OVER (
            PARTITION BY product_id
            ORDER BY ingest_ts, source_file, product_name NULLS FIRST, dosage_form NULLS FIRST,
                ingest_file_date NULLS FIRST, source_system NULLS FIRST, _rescued_data NULLS FIRST
        ) > 1 THEN 'duplicate'
    END AS _dq_reason
    FROM dim_product_master_raw
),
attributes_checked AS (
    SELECT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts), CASE
        WHEN product_id IS NULL THEN 'not_null'
        WHEN row_number() OVER (
            PARTITION BY product_id
            ORDER BY ingest_ts, source_file, strength NULLS FIRST, container NULLS FIRST,
                ingest_file_date NULLS FIRST, source_system NULLS FIRST, _rescued_data NULLS FIRST
        ) > 1 THEN 'duplicate'
    END AS _dq_reason
    FROM dim_product_attributes_raw
),
products AS (
    SELECT product_id, product_name, dosage_form, strength, container, TIMESTAMP '2025-01-01' AS dim_load_ts
    FROM dim_product_master_raw LEFT JOIN dim_product_attributes_raw USING (product_id)
),
headers_checked AS (
    SELECT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts), CASE
        WHEN batch_id IS NULL THEN 'not_null'
        WHEN row_number() OVER (
            PARTITION BY batch_id
            ORDER BY ingest_ts, source_file, site_id NULLS FIRST, product_id NULLS FIRST,
                parent_batch_id NULLS FIRST, mfg_date NULLS FIRST, batch_size NULLS FIRST,
                ingest_file_date NULLS FIRST, source_system NULLS FIRST, _rescued_data NULLS FIRST
        ) > 1 THEN 'duplicate'
    END AS _dq_reason
    FROM batch_header_raw
),
headers AS (SELECT * EXCLUDE (_dq_reason) FROM headers_checked WHERE _dq_reason IS NULL),
events_typed AS (
    SELECT e.* REPLACE (
        t.value AS event_time, n.value AS event_value, qty::DOUBLE AS qty, timezone('UTC', ingest_ts) AS ingest_ts
    )
    FROM fact_events_src_raw e
    LEFT JOIN times t ON t.text = e.event_time
    LEFT JOIN numbers n ON n.text = e.event_value
),
events_checked AS (
    SELECT *, CASE
        WHEN batch_id IS NULL OR event_type IS NULL OR event_time IS NULL THEN 'not_null'
        WHEN row_number() OVER (
            PARTITION BY batch_id, event_type, event_time
            ORDER BY ingest_ts, source_file, event_value NULLS FIRST, qty NULLS FIRST, amount NULLS FIRST,
                equipment_id NULLS FIRST, event_note NULLS FIRST,
                ingest_file_date NULLS FIRST, source_system NULLS FIRST, _rescued_data NULLS FIRST
        ) > 1 THEN 'duplicate'
        WHEN event_time > TIMESTAMP '2025-01-01' THEN 'future'
        WHEN batch_id NOT IN (SELECT batch_id FROM headers) THEN 'fk_missing'
    END AS _dq_reason
    FROM events_typed
),
clean_events AS (SELECT * EXCLUDE (_dq_reason) FROM events_checked WHERE _dq_reason IS NULL),
tests_typed AS (
    SELECT q.* REPLACE (
        t.value AS test_time, r.value AS result_value, u.value AS upper_limit, l.value AS lower_limit,
        timezone('UTC', ingest_ts) AS ingest_ts
    )
    FROM fact_qc_tests_src_raw q
    LEFT JOIN times t ON t.text = q.test_time
    LEFT JOIN numbers r ON r.text = q.result_value
    LEFT JOIN numbers u ON u.text = q.upper_limit
    LEFT JOIN numbers l ON l.text = q.lower_limit
),
tests_checked AS (
    SELECT *, CASE
        WHEN batch_id IS NULL OR test_name IS NULL OR test_time IS NULL THEN 'not_null'
        WHEN row_number() OVER (
            PARTITION BY batch_id, test_name, test_time
            ORDER BY ingest_ts, source_file, test_value NULLS FIRST, result_value NULLS FIRST,
                upper_limit NULLS FIRST, lower_limit NULLS FIRST,
                ingest_file_date NULLS FIRST, source_system NULLS FIRST, _rescued_data NULLS FIRST
        ) > 1 THEN 'duplicate'
        WHEN test_time > TIMESTAMP '2025-01-01' THEN 'future'
        WHEN batch_id NOT IN (SELECT batch_id FROM headers) THEN 'fk_missing'
    END AS _dq_reason
    FROM tests_typed
),
clean_tests AS (SELECT * EXCLUDE (_dq_reason) FROM tests_checked WHERE _dq_reason IS NULL),
event_fact AS (
    SELECT h.*, event_type, event_time, event_value, qty, amount, equipment_id, event_note
    FROM headers h JOIN clean_events USING (batch_id)
),
test_fact AS (
    SELECT h.*, test_name, test_time, test_value, result_value, upper_limit, lower_limit
    FROM headers h JOIN clean_tests USING (batch_id)
),
-- The event fact as it was published at mid-year. Later deliveries never displace a key's first row.
mid_year_event_fact AS (
    SELECT batch_id, site_id, product_id, event_type, event_time
    FROM headers h JOIN clean_events e USING (batch_id)
    WHERE greatest(h.ingest_ts, e.ingest_ts, event_time) <= TIMESTAMP '2024-07-01'
),
daily_oos AS (
    SELECT event_time::DATE AS event_date, site_id, product_id, count(*) AS oos_count
    FROM event_fact
    WHERE event_type = 'OOS'
    GROUP BY ALL
)
