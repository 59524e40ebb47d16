-- uses: shared_raw
SELECT table_name, count(source_file) AS row_count FROM raw_tables LEFT JOIN raw_rows USING (table_name) GROUP BY ALL
