-- uses: shared_raw
WITH loads AS (
    SELECT table_name, timezone('UTC', ingest_ts)::DATE AS load_date, count(*) AS loaded
    FROM raw_rows
    WHERE table_name IN ('batch_header_raw', 'fact_events_src_raw', 'fact_qc_tests_src_raw')
    GROUP BY ALL
),
days AS (
    SELECT table_name, min(load_date) AS first_date,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads
    GROUP BY table_name
),
weeks AS (
    SELECT table_name, load_date, coalesce(loaded, 0) AS row_count,
        if(load_date - first_date >= 7, (
            SELECT coalesce(sum(loaded), 0) FROM loads l
            WHERE l.table_name = d.table_name AND l.load_date BETWEEN d.load_date - 7 AND d.load_date - 1
        ), NULL)::BIGINT AS prior_week_rows
    FROM days d LEFT JOIN loads USING (table_name, load_date)
)
SELECT *, CASE
    WHEN row_count = 0 THEN 'missing'
    WHEN 7 * row_count > 2 * prior_week_rows THEN 'high'
    WHEN 14 * row_count < prior_week_rows THEN 'low'
    ELSE 'ok'
END AS status
FROM weeks
