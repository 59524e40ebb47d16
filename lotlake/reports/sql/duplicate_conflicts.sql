-- uses: shared_clean
SELECT batch_id, test_name, test_time, count(*) AS copies,
    count(DISTINCT [test_value, result_value, upper_limit, lower_limit]) AS variants,
    min(result_value) AS min_result, max(result_value) AS max_result
FROM tests_typed
WHERE batch_id IS NOT NULL AND test_name IS NOT NULL AND test_time IS NOT NULL
GROUP BY ALL
HAVING variants > 1
