WITH lines AS (
    SELECT file_path, line_no,
        line_no > min(line_no) OVER (PARTITION BY file_path) AND regexp_matches(line_text, '\S') AS is_data,
        len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) AS width
    FROM landing_lines
),
files AS (
    SELECT file_path, count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND width <> header_width) AS ragged_lines,
        regexp_matches(file_path, '(^|/)[_.]') AS is_hidden,
        regexp_extract(
            file_path,
            '(?:^|/)(dim_product_master|dim_product_attributes|batch_header|dim_equipment|dim_site)[^/]*\.csv$', 1
        ) || regexp_extract(file_path, '(?:^|/)(fact_events_src|fact_qc_tests_src)\.csv$', 1) AS feed
    FROM (SELECT *, first(width) OVER (PARTITION BY file_path ORDER BY line_no) AS header_width FROM lines)
    GROUP BY file_path
)
SELECT file_path,
    CASE
        WHEN is_hidden THEN 'hidden' WHEN feed = '' THEN 'unmatched' WHEN data_lines = 0 THEN 'empty' ELSE 'loadable'
    END AS status,
    if(status IN ('empty', 'loadable'), feed || '_raw', NULL) AS table_name,
    data_lines,
    if(status IN ('empty', 'loadable'), ragged_lines, NULL) AS ragged_lines
FROM files
