-- uses: shared_clean
-- Later deliveries never displace a key's first row, so only time and headers can change a row's verdict.
WITH verdicts(table_name, at_mid_year, at_year_end) AS (
    SELECT 'dq_quarantine_batch_header', if(ingest_ts <= TIMESTAMP '2024-07-01', _dq_reason, NULL), _dq_reason
    FROM headers_checked
    UNION ALL
    SELECT 'dq_quarantine_fact_events_src', CASE
        WHEN ingest_ts > TIMESTAMP '2024-07-01' THEN NULL
        WHEN _dq_reason IN ('not_null', 'duplicate') THEN _dq_reason
        WHEN event_time > TIMESTAMP '2024-07-01' THEN 'future'
        WHEN batch_id NOT IN (SELECT batch_id FROM headers WHERE ingest_ts <= TIMESTAMP '2024-07-01') THEN 'fk_missing'
    END, _dq_reason
    FROM events_checked
)
SELECT table_name, reason AS _dq_reason,
    count(*) FILTER (at_mid_year IS DISTINCT FROM reason) AS new_rows,
    count(*) FILTER (at_mid_year = at_year_end) AS remaining_rows,
    count(*) FILTER (at_year_end IS DISTINCT FROM reason) AS gone_rows
FROM (SELECT *, unnest(list_distinct([at_mid_year, at_year_end])) AS reason FROM verdicts)
GROUP BY ALL
