"""DuckDB reference queries for the word statistics jobs."""

WORDS_CTE = r"""
    words AS (
        SELECT * FROM (SELECT lang, unnest(string_split_regex(text, '[ \n\r]')) AS word FROM documents)
        WHERE word <> '')"""

WORD_COUNT_CASED = f"""
    WITH {WORDS_CTE}
    SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) AS place
    FROM words WHERE length(word) > 5 GROUP BY word"""

# DuckDB's case mapping is one character to one, so replace the sharp s with "ss" before uppercasing.
LONG_WORD_VOCABULARY = rf"""
    WITH {WORDS_CTE}
    SELECT word, length(word)::INT AS word_length, lower(word) AS lower_word,
           upper(replace(word, 'ß', 'ss')) AS upper_word, word[1] AS initial,
           regexp_matches(word, '^\pL') AS starts_with_letter
    FROM (SELECT DISTINCT word FROM words WHERE length(word) > 5)"""

Z_WORD_MEAN_LENGTH = f"""
    WITH {WORDS_CTE}
    SELECT count(*) AS occurrences, avg(length(word)) AS mean_length FROM words WHERE lower(word) LIKE 'z%'"""

MEAN_LENGTH_BY_INITIAL = rf"""
    WITH {WORDS_CTE}
    SELECT initial, count(*) AS occurrences, avg(length(word)) AS mean_length,
           (row_number() OVER (ORDER BY initial))::INT AS place
    FROM (SELECT word, lower(word)[1] AS initial FROM words)
    WHERE regexp_matches(initial, '\pL') GROUP BY initial"""

WORD_COUNT_STREAM = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents) GROUP BY word"""
