-- uses: shared_clean
WITH timely AS (
    SELECT *, list_position(['START', 'END', 'HOLD', 'RELEASE', 'REJECT'], event_type) AS precedence
    FROM events_typed
    WHERE batch_id IS NOT NULL AND event_type IS NOT NULL AND event_time <= TIMESTAMP '2025-01-01'
)
SELECT batch_id,
    last(event_type ORDER BY event_time, precedence) FILTER (precedence > 0) AS status,
    max(event_time) FILTER (precedence > 0) AS status_time,
    bool_or(event_type = 'OOS') AS has_oos,
    max(event_time) AS last_event_time
FROM timely
GROUP BY batch_id
