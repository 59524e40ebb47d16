-- uses: shared_clean
SELECT DISTINCT batch_id, test_name, test_time, result_value,
    if(result_value < lower_limit, 'low', 'high') AS side, site_id, product_id
FROM tests_typed LEFT JOIN headers USING (batch_id)
WHERE batch_id IS NOT NULL AND test_name IS NOT NULL AND test_time IS NOT NULL
    AND (result_value < lower_limit OR result_value > upper_limit)
