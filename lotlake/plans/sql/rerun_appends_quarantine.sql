-- uses: shared_clean
SELECT * FROM (
    SELECT 'batch_header_sl' AS table_name, TIMESTAMP '2025-01-01' AS run_ts, count(*) AS row_count FROM headers
    UNION ALL
    SELECT 'fact_events_src_sl', TIMESTAMP '2025-01-01', count(*) FROM clean_events
    UNION ALL
    SELECT 'dq_quarantine_batch_header', TIMESTAMP '2025-01-01', count(_dq_reason) FROM headers_checked
    UNION ALL
    SELECT 'dq_quarantine_fact_events_src', TIMESTAMP '2025-01-01', count(_dq_reason) FROM events_checked
    UNION ALL
    SELECT 'dq_quarantine_batch_header', TIMESTAMP '2024-07-01', count(*) - count(DISTINCT batch_id)
    FROM headers_checked WHERE ingest_ts <= TIMESTAMP '2024-07-01'
    UNION ALL
    SELECT 'dq_quarantine_fact_events_src', TIMESTAMP '2024-07-01',
        count(*) - (SELECT count(*) FROM mid_year_event_fact)
    FROM events_typed WHERE ingest_ts <= TIMESTAMP '2024-07-01'
)
WHERE row_count > 0
