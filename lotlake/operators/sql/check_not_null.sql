SELECT batch_id, test_name, test_time, result_value, source_file,
    batch_id IS NOT NULL AND test_name IS NOT NULL AND test_time IS NOT NULL AS is_good
FROM fact_qc_tests_src_raw
