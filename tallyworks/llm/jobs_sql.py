"""DuckDB reference queries used to test the exactly specified output columns of `jobs`."""

QUALITY_COUNTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place + shift) AS n
        FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
            range(3) AS shifts(shift)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)"""

LICENSE_FAMILY_PLACES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), places AS (
        SELECT doc_id, place - 1 AS place, CASE
            WHEN ahead = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
            WHEN ahead[:2] = ['apache', 'license'] THEN 'apache'
            WHEN ahead[:2] = ['cc', 'by'] THEN 'cc-by'
            WHEN ahead[:2] = ['mit', 'license'] THEN 'mit' END AS family
        FROM (
            SELECT *, list(word) OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
            FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        ) WHERE family IS NOT NULL
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word, coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""
