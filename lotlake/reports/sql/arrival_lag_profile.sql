-- uses: shared_clean
WITH lags AS (
    SELECT source_system, date_trunc('month', ingest_ts)::DATE AS ingest_month,
        floor((epoch_us(ingest_ts) - epoch_us(event_time)) / 1000000)::BIGINT AS seconds
    FROM clean_events
)
SELECT source_system, ingest_month, count(*) AS event_count, count(*) FILTER (seconds > 172800) AS late_count,
    list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_lag_s,
    list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_lag_s,
    max(seconds) AS max_lag_s
FROM lags
GROUP BY source_system, ingest_month
