-- uses: shared_clean
WITH verdicts AS (
    SELECT batch_id, event_time AS release_time, site_id, product_id, event_type
    FROM event_fact
    WHERE event_type IN ('RELEASE', 'REJECT')
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY event_time, event_type = 'RELEASE') = 1
),
latest_results AS (
    SELECT batch_id, test_name, result_value < lower_limit OR result_value > upper_limit AS fails
    FROM clean_tests JOIN verdicts USING (batch_id)
    WHERE result_value IS NOT NULL AND test_time <= release_time
    QUALIFY row_number() OVER (PARTITION BY batch_id, test_name ORDER BY test_time DESC) = 1
)
SELECT batch_id, release_time, site_id, product_id,
    count(*) FILTER (fails) AS open_failures,
    3 - count(*) FILTER (test_name IN ('assay', 'total_impurities', 'water_content')) AS missing_tests
FROM verdicts LEFT JOIN latest_results USING (batch_id)
WHERE event_type = 'RELEASE'
GROUP BY ALL
HAVING open_failures > 0 OR missing_tests > 0
