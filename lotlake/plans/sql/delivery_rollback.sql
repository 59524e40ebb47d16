-- uses: shared_clean
WITH withdrawn AS (
    SELECT source_file FROM events_checked GROUP BY ALL HAVING 5 * count(_dq_reason) > count(*)
),
rebuilt AS (
    SELECT e.*, site_id, product_id
    FROM (FROM events_typed ANTI JOIN withdrawn USING (source_file)) e JOIN headers USING (batch_id)
    WHERE event_type IS NOT NULL AND event_time <= TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, event_type, event_time ORDER BY e.ingest_ts, e.source_file, event_value NULLS FIRST
    ) = 1
),
figure AS (
    SELECT event_time::DATE AS event_date, site_id, product_id, count(*) AS oos_count
    FROM rebuilt WHERE event_type = 'OOS' GROUP BY ALL
)
SELECT batch_id, event_type, event_time, lost.source_file AS old_source_file,
    if(r.source_file IS NULL, 'removed', 'replaced') AS change_type,
    r.source_file AS new_source_file, r.event_value AS new_event_value, coalesce(oos_count, 0) AS oos_count_after
FROM (FROM clean_events SEMI JOIN withdrawn USING (source_file)) lost
JOIN headers h USING (batch_id)
LEFT JOIN rebuilt r USING (batch_id, event_type, event_time)
LEFT JOIN figure f ON f.event_date = event_time::DATE
    AND f.site_id IS NOT DISTINCT FROM h.site_id AND f.product_id IS NOT DISTINCT FROM h.product_id
