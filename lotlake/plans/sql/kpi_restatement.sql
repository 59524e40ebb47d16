-- uses: shared_clean
WITH published AS (
    SELECT event_time::DATE AS event_date, site_id, product_id, count(*) AS oos_count
    FROM mid_year_event_fact WHERE event_type = 'OOS' GROUP BY ALL
)
SELECT n.event_date, n.site_id, n.product_id, o.oos_count AS old_count, n.oos_count AS new_count,
    if(o.oos_count IS NULL, 'insert', 'update') AS change_type, n.event_date < DATE '2024-07-01' AS is_restated
FROM daily_oos n
LEFT JOIN published o ON o.event_date = n.event_date
    AND o.site_id IS NOT DISTINCT FROM n.site_id AND o.product_id IS NOT DISTINCT FROM n.product_id
WHERE o.oos_count IS DISTINCT FROM n.oos_count
