-- uses: shared_clean
WITH spellings AS (
    SELECT DISTINCT batch_id,
        translate(trim(batch_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (SELECT batch_id FROM headers UNION SELECT batch_id FROM fact_events_src_raw)
),
likely AS (
    SELECT unknown.batch_id, min(known.batch_id) AS likely_batch_id
    FROM (FROM spellings ANTI JOIN headers USING (batch_id)) unknown
    JOIN (FROM spellings SEMI JOIN headers USING (batch_id)) known USING (spelling)
    GROUP BY ALL
),
rejects AS (
    SELECT batch_id, event_type, event_time, NULL::TIMESTAMP AS day_first, event_value, ingest_ts, source_file, _dq_reason
    FROM events_checked WHERE _dq_reason IN ('not_null', 'fk_missing') AND event_time IS NOT NULL
    UNION ALL
    SELECT batch_id, event_type, NULL,
        if(
            regexp_full_match(event_time, ' *\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d *'),
            try_strptime(trim(event_time, ' '), '%d/%m/%Y %H:%M'), NULL
        ),
        n.value, timezone('UTC', ingest_ts), source_file, 'not_null'
    FROM fact_events_src_raw e LEFT JOIN times t ON t.text = e.event_time LEFT JOIN numbers n ON n.text = e.event_value
    WHERE t.value IS NULL
),
repaired AS (
    SELECT r.* REPLACE (coalesce(likely_batch_id, batch_id) AS batch_id, coalesce(day_first, event_time) AS event_time),
        r.batch_id AS old_batch_id, r.event_time AS old_time
    FROM rejects r LEFT JOIN likely USING (batch_id)
    WHERE likely_batch_id IS NOT NULL OR day_first IS NOT NULL
)
SELECT old_batch_id, batch_id, event_type, event_time, event_value, source_file, _dq_reason AS old_reason,
    CASE
        WHEN batch_id IS NULL OR event_type IS NULL OR event_time IS NULL THEN 'not_null'
        WHEN place > 1 OR EXISTS (
            FROM clean_events c
            WHERE c.batch_id = r.batch_id AND c.event_type = r.event_type
                AND if(r.day_first IS NULL, c.event_time, date_trunc('minute', c.event_time)) = r.event_time
        ) THEN 'duplicate'
        WHEN event_time > TIMESTAMP '2025-01-01' THEN 'future'
        WHEN batch_id NOT IN (SELECT batch_id FROM headers) THEN 'fk_missing'
        ELSE 'released'
    END AS new_status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY batch_id, event_type, event_time
        ORDER BY ingest_ts, source_file, old_batch_id, old_time NULLS FIRST, event_value NULLS FIRST
    ) AS place
    FROM repaired
) r
