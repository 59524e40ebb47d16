-- uses: shared_clean
WITH RECURSIVE batches AS (
    SELECT batch_id, parent_batch_id,
        batch_id IN (SELECT batch_id FROM clean_events WHERE event_type = 'REJECT') AS is_rejected,
        batch_id IN (SELECT batch_id FROM clean_events WHERE event_type = 'RELEASE') AS was_released
    FROM headers
),
descent AS (
    SELECT *, batch_id AS rejected_ancestor_id, 0 AS hops FROM batches WHERE is_rejected
    UNION ALL
    SELECT child.*, rejected_ancestor_id, hops + 1
    FROM descent JOIN batches child ON child.parent_batch_id = descent.batch_id
    WHERE hops = 0 OR NOT descent.is_rejected
)
SELECT batch_id, rejected_ancestor_id, hops, was_released FROM descent WHERE batch_id <> rejected_ancestor_id
