-- uses: shared_clean
SELECT table_name, source_file, count(*) AS rows_in, count(_dq_reason) AS rejected_rows,
    count(*) FILTER (_dq_reason = 'duplicate') AS duplicate_rows,
    rejected_rows / rows_in AS reject_share, 5 * rejected_rows > rows_in AS is_flagged
FROM (
    SELECT 'fact_events_src_raw' AS table_name, source_file, _dq_reason FROM events_checked
    UNION ALL SELECT 'fact_qc_tests_src_raw', source_file, _dq_reason FROM tests_checked
)
GROUP BY table_name, source_file
