-- uses: shared_clean
WITH cells AS (
    SELECT 'fact_events_src_raw' AS table_name, name, value
    FROM (UNPIVOT fact_events_src_raw ON event_time, event_value)
    UNION ALL
    SELECT 'fact_qc_tests_src_raw', name, value
    FROM (UNPIVOT fact_qc_tests_src_raw ON test_time, result_value, upper_limit, lower_limit)
)
SELECT table_name, name AS column_name, regexp_replace(c.value, '[0-9]+', '9', 'g') AS shape,
    count(*) AS lost_rows, min(c.value) AS example_value
FROM cells c
LEFT JOIN times t ON t.text = c.value
LEFT JOIN numbers n ON n.text = c.value
WHERE if(name IN ('event_time', 'test_time'), t.value IS NULL, n.value IS NULL)
GROUP BY ALL
