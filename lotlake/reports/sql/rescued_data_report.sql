-- uses: shared_raw
WITH documents AS (
    SELECT *, row_number() OVER () AS row_id,
        CASE WHEN json_valid(_rescued_data) THEN try_cast(_rescued_data::JSON AS MAP(VARCHAR, VARCHAR)) END AS members
    FROM raw_rows
    WHERE _rescued_data IS NOT NULL
),
entries AS (
    SELECT *, unnest(coalesce(map_entries(members), [{'key': NULL, 'value': _rescued_data}])) AS entry FROM documents
)
SELECT table_name, entry.key AS column_name, count(DISTINCT row_id) AS rescued_rows,
    count(DISTINCT entry.value) AS distinct_values, count(DISTINCT source_file) AS file_count,
    timezone('UTC', max(ingest_ts)) AS last_ingest_ts
FROM entries
GROUP BY ALL
