-- uses: shared_clean
SELECT batch_id, test_name, test_time, source_file, coalesce(value <= TIMESTAMP '2025-01-01', true) AS is_good
FROM fact_qc_tests_src_raw LEFT JOIN times ON text = test_time
