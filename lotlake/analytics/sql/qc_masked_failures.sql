-- uses: shared_clean
SELECT batch_id, test_name, test_time, site_id, test_value, result_value, upper_limit, lower_limit,
    abs(test_value - result_value) AS reporting_gap
FROM test_fact
WHERE (test_value < lower_limit OR test_value > upper_limit)
    AND result_value BETWEEN coalesce(lower_limit, '-inf'::DOUBLE) AND coalesce(upper_limit, 'inf'::DOUBLE)
