SELECT batch_id, event_type, event_time, event_value, timezone('UTC', ingest_ts) AS ingest_ts, source_file,
    row_number() OVER (
        PARTITION BY batch_id, event_type, event_time
        ORDER BY ingest_ts, source_file, event_value NULLS FIRST, qty NULLS FIRST, amount NULLS FIRST,
            equipment_id NULLS FIRST, event_note NULLS FIRST,
            ingest_file_date NULLS FIRST, source_system NULLS FIRST, _rescued_data NULLS FIRST
    ) = 1 AS is_good
FROM fact_events_src_raw
