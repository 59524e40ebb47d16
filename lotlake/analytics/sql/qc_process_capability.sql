-- uses: shared_clean
SELECT product_id, test_name, lower_limit, upper_limit, count(*) AS result_count, avg(result_value) AS mean_result,
    if(count(DISTINCT result_value) = 1, 0, stddev_samp(result_value)) AS sd_result,
    least(upper_limit - mean_result, mean_result - lower_limit) / (3 * nullif(sd_result, 0)) AS ppk
FROM test_fact
WHERE result_value IS NOT NULL AND product_id IS NOT NULL AND coalesce(lower_limit, upper_limit) IS NOT NULL
GROUP BY product_id, test_name, lower_limit, upper_limit
HAVING count(*) >= 10
