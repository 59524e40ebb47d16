-- uses: shared_clean
SELECT batch_id, event_type, event_time, if(_dq_reason IS NULL, 'released', 'waiting') AS status
FROM events_checked
WHERE _dq_reason IS NULL OR _dq_reason = 'fk_missing'
