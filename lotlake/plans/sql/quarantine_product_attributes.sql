-- uses: shared_clean
SELECT * EXCLUDE (_dq_reason), TIMESTAMP '2025-01-01' AS _dq_ts FROM attributes_checked WHERE _dq_reason IS NOT NULL
