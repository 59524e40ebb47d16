-- uses: shared_clean
SELECT batch_id, event_type, event_time AS raw_time, t.value AS event_time, event_value AS raw_value,
    n.value AS event_value, qty::DOUBLE AS qty, amount, source_file
FROM fact_events_src_raw e
LEFT JOIN times t ON t.text = e.event_time
LEFT JOIN numbers n ON n.text = e.event_value
