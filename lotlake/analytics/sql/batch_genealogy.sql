-- uses: shared_clean
WITH RECURSIVE descent AS (
    SELECT batch_id, batch_id AS root_batch_id, 0 AS depth
    FROM headers
    WHERE parent_batch_id IS NULL OR parent_batch_id NOT IN (SELECT batch_id FROM headers)
    UNION ALL
    SELECT child.batch_id, root_batch_id, depth + 1
    FROM descent JOIN headers child ON child.parent_batch_id = descent.batch_id
)
SELECT batch_id, root_batch_id, depth, root_batch_id IS NULL AS reaches_loop
FROM headers LEFT JOIN descent USING (batch_id)
