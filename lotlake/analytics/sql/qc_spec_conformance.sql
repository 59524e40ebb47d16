-- uses: shared_clean
WITH outcomes AS (
    SELECT site_id, test_name, date_trunc('month', test_time)::DATE AS test_month, CASE
        WHEN result_value IS NULL OR (lower_limit IS NULL AND upper_limit IS NULL) THEN 'unjudged'
        WHEN result_value < lower_limit THEN 'below'
        WHEN result_value > upper_limit THEN 'above'
        ELSE 'within'
    END AS outcome
    FROM test_fact
)
SELECT site_id, test_name, test_month, count(*) AS test_count,
    count(*) FILTER (outcome = 'unjudged') AS unjudged_count,
    count(*) FILTER (outcome = 'below') AS below_count,
    count(*) FILTER (outcome = 'above') AS above_count,
    count(*) FILTER (outcome = 'within') AS within_count,
    (below_count + above_count) / nullif(test_count - unjudged_count, 0) AS fail_share
FROM outcomes
GROUP BY site_id, test_name, test_month
