WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
boilerplate AS (
    SELECT content, true AS is_boilerplate
    FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content
    HAVING count(*) >= 5
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_boilerplate IS NULL), '') AS text,
        count(is_boilerplate) AS n_removed_lines
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
