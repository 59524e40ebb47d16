WITH orphans AS (
    SELECT batch_id, count(*) FILTER (is_event) AS event_rows, count(*) FILTER (NOT is_event) AS test_rows,
        timezone('UTC', min(ingest_ts)) AS first_ingest_ts
    FROM (
        SELECT batch_id, ingest_ts, true AS is_event FROM fact_events_src_raw
        UNION ALL SELECT batch_id, ingest_ts, false FROM fact_qc_tests_src_raw
    )
    ANTI JOIN batch_header_raw USING (batch_id)
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT o.*, min(h.batch_id) AS likely_batch_id
FROM orphans o
LEFT JOIN batch_header_raw h
    ON translate(trim(h.batch_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(trim(o.batch_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
