-- uses: shared_clean
WITH regions AS (
    SELECT DISTINCT ON (site_id) site_id, site_region
    FROM dim_site_raw
    ORDER BY ingest_ts, source_file, site_name NULLS FIRST, site_region NULLS FIRST
)
SELECT ['both', 'region', 'form', 'total'][grouping(site_region, dosage_form) + 1] AS grain, site_region, dosage_form,
    count(*) AS event_count, count(*) FILTER (event_type = 'OOS') AS oos_count,
    count(DISTINCT batch_id) AS batch_count, count(DISTINCT batch_id) FILTER (event_type = 'OOS') AS oos_batch_count,
    oos_batch_count / batch_count AS oos_batch_share
FROM event_fact
LEFT JOIN regions USING (site_id)
LEFT JOIN (FROM masters_checked WHERE _dq_reason IS NULL) USING (product_id)
GROUP BY CUBE (site_region, dosage_form)
HAVING count(*) > 0
