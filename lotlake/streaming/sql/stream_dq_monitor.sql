-- uses: shared_clean
SELECT (ingest_ts::DATE - days_back::INTEGER)::TIMESTAMP AS window_start, source_system, count(*) AS rows_in,
    count(*) FILTER (batch_id IS NULL OR event_type IS NULL OR event_time IS NULL) AS incomplete_rows,
    count(*) FILTER (event_time > ingest_ts) AS postdated_rows,
    incomplete_rows / rows_in AS incomplete_share
FROM (SELECT *, unnest(range(7)) AS days_back FROM events_typed)
GROUP BY window_start, source_system
