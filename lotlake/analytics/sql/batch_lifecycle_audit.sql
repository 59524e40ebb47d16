-- uses: shared_clean
WITH batches AS (
    SELECT batch_id, site_id, mfg_date,
        min(event_time) FILTER (event_type = 'START') AS start_time,
        min(event_time) FILTER (event_type = 'END') AS end_time,
        min(event_time) FILTER (event_type IN ('RELEASE', 'REJECT')) AS verdict_time,
        count(DISTINCT event_type) FILTER (event_type IN ('RELEASE', 'REJECT')) AS kinds_of_verdict
    FROM event_fact
    GROUP BY ALL
)
SELECT batch_id, site_id, finding, start_time, end_time, verdict_time
FROM (
    SELECT *, 'no_start' AS finding FROM batches WHERE start_time IS NULL
    UNION ALL SELECT *, 'started_before_mfg_date' FROM batches WHERE start_time < mfg_date
    UNION ALL SELECT *, 'end_before_start' FROM batches WHERE end_time < start_time
    UNION ALL SELECT *, 'verdict_without_end' FROM batches WHERE verdict_time IS NOT NULL AND end_time IS NULL
    UNION ALL SELECT *, 'verdict_before_end' FROM batches WHERE verdict_time < end_time
    UNION ALL SELECT *, 'conflicting_verdicts' FROM batches WHERE kinds_of_verdict = 2
)
