-- uses: shared_clean
SELECT product_id, test_name, count(*) AS result_count,
    if(count(DISTINCT result_value) = 1, 0, regr_slope(result_value, day)) AS slope_per_day,
    regr_intercept(result_value, day) AS intercept,
    if(count(DISTINCT result_value) = 1, NULL, regr_r2(result_value, day)) AS r_squared
FROM (SELECT *, (epoch_us(test_time) - epoch_us(TIMESTAMP '2024-01-01')) / 86400e6 AS day FROM test_fact)
WHERE result_value IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id, test_name
HAVING count(*) >= 10 AND count(DISTINCT test_time) > 1
