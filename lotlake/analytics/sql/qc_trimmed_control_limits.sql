-- uses: shared_clean
WITH RECURSIVE trimming AS (
    SELECT product_id, test_name, count(*) AS result_count, 0 AS rounds, list(result_value) AS kept
    FROM test_fact
    WHERE result_value IS NOT NULL AND product_id IS NOT NULL
    GROUP BY product_id, test_name
    HAVING count(*) >= 20
    UNION ALL
    SELECT product_id, test_name, result_count, rounds + 1, [x FOR x IN kept IF abs(x - mean) <= reach]
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM trimming)
    WHERE list_unique(kept) > 1 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > reach
)
SELECT product_id, test_name, result_count, len(kept) AS kept_count, rounds, list_avg(kept) AS center,
    center - 3 * list_stddev_samp(kept) AS lower_control, center + 3 * list_stddev_samp(kept) AS upper_control
FROM trimming
QUALIFY rounds = max(rounds) OVER (PARTITION BY product_id, test_name)
