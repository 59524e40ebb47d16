-- uses: shared_clean
SELECT *, TIMESTAMP '2025-01-01' AS _dq_ts FROM events_checked WHERE _dq_reason IS NOT NULL
