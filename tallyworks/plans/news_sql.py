"""DuckDB reference queries for the news jobs."""

_ENTITY_PATTERN = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)*"


def _json_integer_sql(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '{field}' AS BIGINT), NULL)"


def _mentions_cte(source_table: str) -> str:
    return f"""
    mentions AS (
        SELECT *, unnest(found) AS entity, generate_subscripts(found, 1)::INT AS mention_no
        FROM (SELECT msg_id, received_at::DATE AS received_day, epoch_seconds,
                     [run FOR run IN regexp_extract_all(text, '{_ENTITY_PATTERN}') IF regexp_matches(run, '[A-Za-z]')] AS found
              FROM {source_table}))"""


_ARTICLES_CTES = f"""
    values_read AS (SELECT msg_id, received_at, if(json_valid(payload), payload, NULL) AS value FROM news_feed),
    objects AS (SELECT msg_id, received_at, if(json_type(value) = 'OBJECT', value, NULL) AS doc FROM values_read),
    articles AS (
        SELECT *, {_json_integer_sql("id")} AS article_id, {_json_integer_sql("datetime")} AS epoch_seconds,
               (doc ->> 'headline') || coalesce('. ' || (doc ->> 'summary'), '') AS text
        FROM objects),
    first_copies AS (
        SELECT * FROM articles WHERE doc IS NOT NULL
        QUALIFY article_id IS NULL OR row_number() OVER (PARTITION BY article_id ORDER BY received_at, msg_id) = 1)"""

_ALL_MENTIONS_CTES = f"{_ARTICLES_CTES}, {_mentions_cte('articles')}"

_TEXT_COLUMNS_WITH_DEFAULTS = """
    if(json_exists(doc, '$.headline'), doc ->> 'headline', 'No headline') AS headline,
    if(json_exists(doc, '$.summary'), doc ->> 'summary', 'No summary') AS summary,
    if(json_exists(doc, '$.source'), doc ->> 'source', 'Unknown') AS source"""

NEWS_PARSE_VALIDATE = f"""
    WITH {_ARTICLES_CTES}
    SELECT msg_id, doc IS NOT NULL AS well_formed, article_id,
           make_timestamp(if(epoch_seconds BETWEEN -62135596800 AND 253402300799, epoch_seconds, NULL) * 1000000)
               AS published_at,
           doc ->> 'source' AS source, text AS article_text
    FROM articles"""

NEWS_ENTITY_MENTIONS = (
    f"WITH {_ALL_MENTIONS_CTES} SELECT msg_id, mention_no, entity FROM mentions"
)

NEWS_INGEST_STREAM = f"""
    WITH {_ARTICLES_CTES} SELECT msg_id, article_id, epoch_seconds, {_TEXT_COLUMNS_WITH_DEFAULTS} FROM first_copies"""

NEWS_MESSAGES_BY_ID = f"""
    WITH {_ARTICLES_CTES}
    SELECT msg_id, article_id,
           json_object('id', article_id, 'datetime', epoch_seconds, 'headline', headline, 'summary', summary,
                       'source', source)::VARCHAR AS payload,
           row_number() OVER (ORDER BY coalesce(article_id, 0), msg_id) AS place
    FROM (SELECT *, {_TEXT_COLUMNS_WITH_DEFAULTS} FROM articles WHERE doc IS NOT NULL)"""

NEWS_ENTITY_COUNTS_STREAM = f"WITH {_ALL_MENTIONS_CTES} SELECT entity, count(*) AS mentions FROM mentions GROUP BY entity"

NEWS_ENTITY_LATEST_COUNTS = NEWS_ENTITY_COUNTS_STREAM

NEWS_ENTITY_HISTORY = f"""
    WITH {_ALL_MENTIONS_CTES}
    SELECT batch_day, entity, count(*) AS mentions
    FROM (SELECT DISTINCT received_at::DATE AS batch_day FROM news_feed) JOIN mentions ON received_day <= batch_day
    GROUP BY batch_day, entity"""

NEWS_ENTITY_UPSERT = f"""
    WITH {_ALL_MENTIONS_CTES}
    SELECT entity, count(*) AS mentions, max(received_day) AS changed_day FROM mentions GROUP BY entity"""

NEWS_TOP_ENTITIES = f"""
    WITH {_ARTICLES_CTES}, {_mentions_cte("first_copies")},
    placed AS (
        SELECT entity AS name, count(*) AS total,
               least(row_number() OVER (ORDER BY count(*) DESC, entity), 11)::INT AS place
        FROM mentions GROUP BY entity)
    SELECT place, if(place = 11, 'Other', min(name)) AS entity, sum(total)::BIGINT AS mentions, place = 11 AS is_other
    FROM placed GROUP BY place"""

NEWS_ENTITIES_BY_TYPE = f"""
    WITH {_ARTICLES_CTES},
    runs AS (
        SELECT unnest(regexp_extract_all(text, '{_ENTITY_PATTERN}')) AS entity,
               unnest(string_split_regex(text, '{_ENTITY_PATTERN}')) AS text_before
        FROM articles),
    typed AS (
        SELECT entity, CASE WHEN regexp_matches(entity, ' (Corp|Inc|Ltd|Group|Bank)$') THEN 'ORG'
                            WHEN regexp_matches(entity, '^(Mr|Ms|Dr) ') THEN 'PERSON'
                            WHEN text_before LIKE '% in ' THEN 'GPE' END AS entity_type
        FROM runs WHERE regexp_matches(entity, '[A-Za-z]'))
    SELECT entity_type, entity, count(*) AS mentions FROM typed WHERE entity_type IS NOT NULL GROUP BY ALL"""

NEWS_DAILY_TRENDS_STREAM = f"""
    WITH {_ALL_MENTIONS_CTES}
    SELECT DATE '1970-01-01' + (epoch_seconds // 86400)::INT AS published_day, entity, count(*) AS mentions
    FROM mentions WHERE epoch_seconds BETWEEN 0 AND 253402300799 GROUP BY ALL"""
