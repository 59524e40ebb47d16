-- uses: shared_clean
-- Holds when the table is read in one micro-batch; otherwise another copy of a key may arrive first.
SELECT * EXCLUDE (ingest_file_date, source_system, _rescued_data) FROM clean_events
