-- uses: shared_clean
WITH results AS (
    SELECT *, coalesce(result_value < lower_limit OR result_value > upper_limit, false) AS fails
    FROM clean_tests
    WHERE result_value IS NOT NULL
)
SELECT t.batch_id, t.test_name, t.test_time, t.result_value,
    if(e.event_time <= t.test_time + INTERVAL 24 HOUR, e.event_time, NULL) AS oos_time,
    r.test_time AS retest_time, NOT r.fails AS retest_passed
FROM (FROM results WHERE fails) t
ASOF LEFT JOIN (FROM clean_events WHERE event_type = 'OOS') e ON e.batch_id = t.batch_id AND e.event_time >= t.test_time
ASOF LEFT JOIN results r ON r.batch_id = t.batch_id AND r.test_name = t.test_name AND r.test_time > t.test_time
