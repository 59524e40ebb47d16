-- uses: shared_clean
SELECT batch_id, site_id, product_id, e.*, t.*
FROM headers h,
LATERAL (
    SELECT count(*) AS event_count, count(*) FILTER (event_type = 'OOS') AS oos_count,
        count(*) FILTER (event_type = 'DEV') AS deviation_count,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM clean_events WHERE batch_id = h.batch_id
) e,
LATERAL (
    SELECT count(*) AS test_count,
        count(*) FILTER (result_value < lower_limit OR result_value > upper_limit) AS failed_test_count
    FROM clean_tests WHERE batch_id = h.batch_id
) t
