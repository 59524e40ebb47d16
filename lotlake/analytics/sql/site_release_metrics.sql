-- uses: shared_clean
WITH verdicts AS (
    SELECT DISTINCT ON (batch_id) batch_id, site_id, event_type AS verdict, event_time AS verdict_time
    FROM event_fact
    WHERE event_type IN ('RELEASE', 'REJECT')
    ORDER BY event_time, event_type <> 'REJECT'
),
troubles AS (
    SELECT batch_id, event_time AS happened FROM clean_events WHERE event_type IN ('OOS', 'DEV')
    UNION ALL
    SELECT batch_id, test_time FROM clean_tests WHERE result_value < lower_limit OR result_value > upper_limit
),
batches AS (
    SELECT *,
        EXISTS (FROM troubles t WHERE t.batch_id = v.batch_id AND happened <= verdict_time) AS had_trouble,
        (SELECT min(event_time) FROM clean_events e WHERE e.batch_id = v.batch_id AND event_type = 'START') AS started
    FROM verdicts v
)
SELECT site_id, date_trunc('month', verdict_time)::DATE AS verdict_month, count(*) AS batch_count,
    count(*) FILTER (verdict = 'REJECT') AS rejected_count,
    count(*) FILTER (verdict = 'RELEASE' AND NOT had_trouble) AS right_first_count,
    right_first_count / batch_count AS right_first_share,
    median((epoch_us(verdict_time) - epoch_us(started)) / 3600e6) FILTER (started <= verdict_time) AS median_lead_hours
FROM batches
GROUP BY site_id, verdict_month
