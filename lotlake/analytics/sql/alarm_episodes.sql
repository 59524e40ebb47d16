-- uses: shared_clean
WITH alarms AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_batch + INTERVAL 30 MINUTE, true) AS starts_episode
    FROM clean_events
    WHERE event_type = 'ALARM'
    WINDOW in_batch AS (PARTITION BY batch_id ORDER BY event_time)
)
SELECT batch_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS alarm_count,
    count(DISTINCT equipment_id) AS machine_count
FROM (SELECT *, sum(starts_episode::INTEGER) OVER (PARTITION BY batch_id ORDER BY event_time) AS episode FROM alarms)
GROUP BY batch_id, episode
