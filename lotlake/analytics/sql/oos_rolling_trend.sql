-- uses: shared_clean
WITH days AS (
    SELECT site_id, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM daily_oos
    GROUP BY site_id
)
SELECT d.site_id, d.event_date,
    coalesce(sum(k.oos_count) FILTER (k.event_date = d.event_date), 0)::BIGINT AS oos_count,
    coalesce(sum(k.oos_count) FILTER (k.event_date > d.event_date - 7), 0)::BIGINT AS oos_7d,
    coalesce(sum(k.oos_count), 0)::BIGINT AS oos_28d
FROM days d
LEFT JOIN daily_oos k
    ON k.site_id IS NOT DISTINCT FROM d.site_id AND k.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY d.site_id, d.event_date
