-- uses: shared_clean
SELECT _dq_reason IS NOT DISTINCT FROM 'not_null' AS has_null,
    _dq_reason IS NOT DISTINCT FROM 'duplicate' AS is_duplicate,
    coalesce(event_time > TIMESTAMP '2025-01-01', false) AS is_future,
    e.batch_id IS NOT NULL AND h.batch_id IS NULL AS is_orphan,
    count(*) AS row_count
FROM events_checked e LEFT JOIN headers h ON h.batch_id = e.batch_id
GROUP BY ALL
