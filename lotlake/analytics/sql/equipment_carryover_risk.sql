-- uses: shared_clean
WITH uses AS (
    SELECT equipment_id, batch_id, max(event_time) AS last_use
    FROM clean_events
    WHERE equipment_id IS NOT NULL
    GROUP BY ALL
)
SELECT r.equipment_id, r.batch_id AS rejected_batch_id, r.last_use AS vacated_at,
    n.event_time AS next_use_at, n.batch_id AS next_batch_id,
    (epoch_us(n.event_time) - epoch_us(r.last_use)) / 3600e6 AS idle_hours
FROM uses r LEFT JOIN clean_events n ON n.equipment_id = r.equipment_id AND n.event_time > r.last_use
WHERE r.batch_id IN (SELECT batch_id FROM clean_events WHERE event_type = 'REJECT')
QUALIFY row_number() OVER (PARTITION BY r.equipment_id, r.batch_id ORDER BY n.event_time, n.batch_id) = 1
