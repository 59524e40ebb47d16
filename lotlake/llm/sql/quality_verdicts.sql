WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS three_words
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeated_windows, range(3) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '\p{Lu}{2,}')) AS n_capital_runs,
        len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless_words
    FROM texts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, (n_words < 50)::INT AS too_short, (100 * n_repeat_words > 50 * n_words)::INT AS repetitive,
        (10 * n_symbols > n_words)::INT AS symbol_heavy, (2 * n_capital_runs > n_words)::INT AS shouting,
        (10 * n_dup_lines > 3 * n_lines)::INT AS duplicate_lines,
        (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT AS odd_word_length,
        (5 * n_letterless_words > n_words)::INT AS few_letters
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    too_short + repetitive > 0 AS base_failed,
    too_short + repetitive + symbol_heavy + shouting = 0 AND duplicate_lines + odd_word_length + few_letters <= 1 AS kept,
    (too_short + 2 * repetitive + 4 * symbol_heavy + 8 * shouting
        + 16 * duplicate_lines + 32 * odd_word_length + 64 * few_letters)::BIGINT AS failure_bits,
    2 AS policy_version
FROM judged
