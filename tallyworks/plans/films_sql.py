"""DuckDB reference queries for the film jobs."""

_INTEGER_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cast_field_sql(index: int, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '{pattern}') THEN try_cast(f[{index}] AS {sql_type}) END"


def _extract_names_sql(index: int) -> str:
    json_expr = f"CASE WHEN json_valid(f[{index}]) THEN f[{index}] END"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN list_sort(json_extract_string({json_expr}, '$.*')) END"


def _valid_lines_sql(file_name: str, field_count: int) -> str:
    return f"""
        SELECT line_id, f, {_cast_field_sql(1, _INTEGER_PATTERN, "BIGINT")} AS film_id
        FROM (SELECT line_id, string_split(line_text, chr(9)) AS f FROM input_lines WHERE file_name = '{file_name}')
        WHERE len(f) = {field_count} AND film_id IS NOT NULL"""


_FILMS_CTE = f"""
    films AS (
        SELECT * FROM ({_valid_lines_sql("films", 9)})
        QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY line_id DESC) = 1)"""

_PLOTS_CTE = rf"""
    plots AS (
        SELECT line_id, try_cast(split_part(line_text, chr(9), 1) AS BIGINT) AS film_id,
               line_text[strpos(line_text, chr(9)) + 1:] AS text
        FROM input_lines WHERE file_name = 'plots' AND regexp_matches(line_text, '^{_INTEGER_PATTERN}\t'))"""

_TF_IDF_CTES = rf"""{_PLOTS_CTE},
    counts AS (
        SELECT line_id, term, film_id, count(*) AS term_count
        FROM (SELECT line_id, film_id, unnest(string_split_regex(lower(text), '[ \t\n\v\f\r]')) AS term FROM plots)
        WHERE term <> '' GROUP BY ALL),
    rarity AS (
        SELECT term, count(*) AS plot_count, ln(((SELECT count(*) FROM plots) + 1) / (count(*) + 1)) AS idf
        FROM counts GROUP BY term),
    weights AS (SELECT *, term_count * idf AS weight FROM counts JOIN rarity USING (term))"""

FILM_CORPUS_LOAD = f"""
    WITH {_FILMS_CTE}, {_PLOTS_CTE}
    SELECT film_id, nullif(f[2], '') AS film_ref, nullif(f[3], '') AS title, nullif(f[4], '') AS release_text,
           {_cast_field_sql(4, _DATE_PATTERN, "DATE")} AS release_date, {_cast_field_sql(5, _INTEGER_PATTERN, "BIGINT")} AS revenue,
           {_cast_field_sql(6, _DECIMAL_PATTERN, "DOUBLE")} AS runtime,
           {_extract_names_sql(7)} AS languages, {_extract_names_sql(8)} AS countries, {_extract_names_sql(9)} AS genres, plot
    FROM films
    LEFT JOIN (SELECT film_id, nullif(arg_max(text, line_id), '') AS plot FROM plots GROUP BY ALL) USING (film_id)"""

FILM_CHARACTERS_LOAD = f"""
    WITH {_FILMS_CTE}
    SELECT line_id, film_id, nullif(f[4], '') AS character_name, {_cast_field_sql(5, _DATE_PATTERN, "DATE")} AS birth_date,
           nullif(f[6], '') AS gender, {_cast_field_sql(7, _DECIMAL_PATTERN, "DOUBLE")} AS height, nullif(f[9], '') AS actor_name,
           {_cast_field_sql(10, "-?[0-9]{1,9}", "INT")} AS actor_age, nullif(f[11], '') AS casting_ref,
           nullif(f[13], '') AS actor_ref, film_id IN (SELECT film_id FROM films) AS film_known
    FROM ({_valid_lines_sql("characters", 13)})"""

FILM_GENRE_SUMMARY = f"""
    WITH {_FILMS_CTE}, {_PLOTS_CTE}
    SELECT genre, count(*) AS film_count, avg({_cast_field_sql(6, _DECIMAL_PATTERN, "DOUBLE")}) AS mean_runtime,
           count(*) FILTER (film_id IN (SELECT film_id FROM plots)) AS with_plot
    FROM (SELECT *, unnest(list_distinct({_extract_names_sql(9)})) AS genre FROM films) GROUP BY genre"""

PLOT_TF_IDF = f"WITH {_TF_IDF_CTES} SELECT line_id, term, film_id, term_count, plot_count, weight FROM weights"

PLOT_SEARCH = f"""
    WITH {_TF_IDF_CTES},
    wanted AS (
        SELECT term, coalesce(idf, ln((SELECT count(*) FROM plots) + 1)) AS search_weight
        FROM (SELECT unnest(['lighthouse', 'keeper', 'storm']) AS term) LEFT JOIN rarity USING (term)),
    products AS (
        SELECT line_id, film_id, sum(weight * search_weight) AS dot, sqrt(sum(weight * weight)) AS norm
        FROM weights LEFT JOIN wanted USING (term) GROUP BY ALL),
    scores AS (
        SELECT *, dot / norm / (SELECT sqrt(sum(search_weight * search_weight)) FROM wanted) AS score
        FROM products WHERE dot > 0)
    SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, line_id))::INT AS place, line_id, film_id, score
    FROM scores QUALIFY place <= 10"""

FILM_RECURRING_CHARACTERS = f"""
    SELECT *, count(DISTINCT film_id) OVER own AS film_count, count(*) OVER own AS instance_count
    FROM (SELECT DISTINCT f[4] AS character_name, film_id, f[11] AS casting_ref FROM ({_valid_lines_sql("characters", 13)}))
    WHERE character_name <> '' AND casting_ref <> ''
    WINDOW own AS (PARTITION BY character_name) QUALIFY film_count >= 2"""
