-- uses: shared_clean
SELECT date_trunc('month', event_time)::DATE AS event_month, count(*) AS row_count,
    count(DISTINCT batch_id) AS batch_count, count(*) FILTER (event_type = 'OOS') AS oos_count, built_at
FROM (
    SELECT batch_id, event_type, event_time, TIMESTAMP '2024-07-01' AS built_at
    FROM mid_year_event_fact WHERE date_trunc('month', event_time) <> DATE '2024-06-01'
    UNION ALL
    SELECT batch_id, event_type, event_time, TIMESTAMP '2025-01-01'
    FROM event_fact WHERE date_trunc('month', event_time) = DATE '2024-06-01'
)
GROUP BY ALL
