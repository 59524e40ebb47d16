-- uses: shared_clean
WITH facts(table_name, batch_id, kind, moment, ingest_ts, source_file) AS (
    SELECT 'fact_events_src_raw', batch_id, event_type, event_time, ingest_ts, source_file FROM events_typed
    UNION ALL SELECT 'fact_qc_tests_src_raw', batch_id, test_name, test_time, ingest_ts, source_file FROM tests_typed
),
traced AS (
    SELECT table_name, source_file, first(source_file) OVER (
        PARTITION BY table_name, batch_id, kind, moment ORDER BY ingest_ts, source_file
    ) AS original_file
    FROM facts
    WHERE batch_id IS NOT NULL AND kind IS NOT NULL AND moment IS NOT NULL
)
SELECT *, count(*) AS repeated_rows FROM traced WHERE source_file <> original_file GROUP BY ALL
