-- uses: shared_clean
SELECT t.batch_id, test_name, test_time, result_value,
    CASE
        WHEN test_time > TIMESTAMP '2024-07-01' THEN 'future'
        WHEN h.batch_id IS NULL OR h.ingest_ts > TIMESTAMP '2024-07-01' THEN 'fk_missing'
    END AS old_reason,
    coalesce(_dq_reason, 'released') AS new_status
FROM tests_checked t LEFT JOIN headers h ON h.batch_id = t.batch_id
WHERE t.ingest_ts <= TIMESTAMP '2024-07-01' AND new_status NOT IN ('not_null', 'duplicate') AND old_reason IS NOT NULL
