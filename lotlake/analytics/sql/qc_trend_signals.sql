-- uses: shared_clean
WITH series AS (
    SELECT *,
        list(result_value) OVER (in_order ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS earlier,
        list(result_value) OVER (in_order ROWS 5 PRECEDING) AS latest
    FROM test_fact
    WHERE result_value IS NOT NULL AND product_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id, test_name ORDER BY test_time, batch_id)
)
SELECT batch_id, test_name, test_time, product_id, result_value,
    coalesce(
        len(earlier) = 20 AND list_unique(earlier) > 1
            AND abs(result_value - list_avg(earlier)) > 3 * list_stddev_samp(earlier),
        false
    ) AS is_jump,
    list_unique(latest) = 6 AND latest IN (list_sort(latest), list_reverse_sort(latest)) AS is_run
FROM series
WHERE is_jump OR is_run
