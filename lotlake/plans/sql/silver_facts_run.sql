-- uses: shared_clean
SELECT 'batch_header_sl' AS table_name, count(*) AS row_count FROM headers
UNION ALL SELECT 'fact_events_src_sl', count(*) FROM clean_events
UNION ALL SELECT 'fact_qc_tests_src_sl', count(*) FROM clean_tests
UNION ALL SELECT 'dq_quarantine_batch_header', count(_dq_reason) FROM headers_checked
UNION ALL SELECT 'dq_quarantine_fact_events_src', count(_dq_reason) FROM events_checked
UNION ALL SELECT 'dq_quarantine_fact_qc_tests_src', count(_dq_reason) FROM tests_checked
