-- uses: shared_clean
SELECT e.* EXCLUDE (ingest_file_date, source_system, _rescued_data), CASE
    WHEN greatest(e.ingest_ts, h.ingest_ts, event_time) <= TIMESTAMP '2024-04-01' THEN TIMESTAMP '2024-04-01'
    WHEN greatest(e.ingest_ts, h.ingest_ts, event_time) <= TIMESTAMP '2024-07-01' THEN TIMESTAMP '2024-07-01'
    WHEN greatest(e.ingest_ts, h.ingest_ts, event_time) <= TIMESTAMP '2024-10-01' THEN TIMESTAMP '2024-10-01'
    ELSE TIMESTAMP '2025-01-01'
END AS accepted_at
FROM clean_events e JOIN headers h USING (batch_id)
