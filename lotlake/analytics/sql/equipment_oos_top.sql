-- uses: shared_clean
WITH counts AS (
    SELECT m.site_id, m.equipment_id, equipment_type,
        count(*) FILTER (event_type = 'OOS') AS oos_count, count(*) AS event_count
    FROM clean_events e JOIN machines m ON m.equipment_id = e.equipment_id::VARCHAR
    GROUP BY ALL
)
SELECT site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY oos_count DESC, equipment_id::BIGINT))::INTEGER AS oos_rank,
    equipment_id, equipment_type, oos_count, event_count
FROM counts
WHERE oos_count > 0
QUALIFY oos_rank <= 5
